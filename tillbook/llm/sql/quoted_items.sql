-- The benchmark items that a document quotes whole and unchanged: a part of its overlaps.
SELECT doc_id, item_id
FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
