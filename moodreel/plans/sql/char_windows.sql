SELECT doc_id, start_offset::INT AS start_offset, substring(text, start_offset + 1, 40) AS window_text,
       substring(text, start_offset + 41, 1) AS next_char
FROM (
    SELECT *, unnest(range(0, length(text) - 40, 5)) AS start_offset
    FROM (SELECT doc_id, lower(text) AS text FROM documents)
)
