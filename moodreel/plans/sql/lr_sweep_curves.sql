WITH lists AS (
    SELECT study_id, file_name, CASE WHEN json_valid(line_text) THEN json_extract(line_text, '$[*]') END AS items
    FROM run_log_lines
    WHERE folder = 'learning_rates' AND line_no = 1
), steps AS (
    SELECT study_id, file_name, step::INT AS step,
           CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(item AS DOUBLE))
                THEN try_cast(item AS DOUBLE) END AS number
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS step FROM lists)
), rates AS (
    SELECT study_id, left(file_name, -8) AS sweep, step, number AS learning_rate
    FROM steps WHERE ends_with(file_name, '_lr.json')
), losses AS (
    SELECT study_id, left(file_name, -10) AS sweep, step, number AS loss
    FROM steps WHERE ends_with(file_name, '_loss.json')
)
SELECT * FROM rates FULL JOIN losses USING (study_id, sweep, step)
