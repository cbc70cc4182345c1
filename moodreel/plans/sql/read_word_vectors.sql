WITH split AS (
    SELECT line_no, regexp_extract_all(line_text, '[^\pZ\t-\r\x85]+') AS fields FROM word_vector_lines
)
SELECT fields[1] AS word, line_no,
       [try_cast(field AS FLOAT) FOR field IN fields[2:]
        IF regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(field AS FLOAT))]
           AS vector
FROM split
WHERE len(fields) = 51 AND len(vector) = 50
QUALIFY line_no = max(line_no) OVER (PARTITION BY word)
