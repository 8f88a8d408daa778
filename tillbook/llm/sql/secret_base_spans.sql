-- The assigned values, access keys and hex strings of each document, and a digest of their spans.
-- A span is the whole match; the least length applies to its value.
WITH detectors(rank, kind, pattern, min_chars) AS (
    VALUES
        (0, 'assign',
         '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 6),
        (1, 'access', '(AKIA[A-Z0-9]+)', 20),
        (2, 'hex', '([0-9a-f]{24,})', 24)
), matched AS (
    -- Each piece runs from the end of one match to the end of the next.
    SELECT doc_id, rank, kind, min_chars,
           regexp_extract_all(text, '(?s).*?' || pattern) AS pieces,
           regexp_extract_all(text, pattern) AS matches,
           regexp_extract_all(text, pattern, 1) AS secrets
    FROM documents JOIN detectors ON regexp_matches(text, pattern)
), steps AS (
    SELECT doc_id, rank, kind, min_chars, generate_subscripts(pieces, 1) AS place,
           length(unnest(pieces)) AS step, length(unnest(matches)) AS chars,
           length(unnest(secrets)) AS value_chars
    FROM matched
), spans AS (
    SELECT doc_id, rank, kind, chars,
           sum(step) OVER (PARTITION BY doc_id, rank ORDER BY place) AS stop
    FROM steps QUALIFY value_chars >= min_chars
)
SELECT doc_id,
       count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(
           string_agg(kind || ':' || (stop - chars) || ':' || stop, ',' ORDER BY stop - chars, rank),
           ''
       )) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
