-- The main text of simple pages: one <article>, with tags only at the edges of its blocks.
SELECT page_id,
       html.regexp_extract('(?s)<article>(.*)</article>', 1)
           .regexp_split_to_array('<[^>]*>')
           .list_transform(lambda block: trim(regexp_replace(block, '\s+', ' ', 'g')))
           .list_filter(lambda block: block != '')
           .array_to_string(chr(10))
           .replace('&quot;', '"')
           .regexp_replace('&amp;?', '&', 'g') AS text
FROM pages
