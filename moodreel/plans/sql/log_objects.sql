-- The log lines that are one JSON object, with maps of their finite numbers and of their integers.
SELECT *,
       map_from_entries([(name, try_cast(doc ->> name AS DOUBLE)) FOR name IN names
                         IF json_type(doc, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            AND isfinite(try_cast(doc ->> name AS DOUBLE))]) AS numbers,
       map_from_entries([(name, try_cast(doc ->> name AS BIGINT)) FOR name IN names
                         IF json_type(doc, name) IN ('BIGINT', 'UBIGINT')]) AS integers
FROM (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc, list_distinct(json_keys(doc)) AS names
    FROM run_log_lines
)
WHERE json_type(doc) = 'OBJECT'
