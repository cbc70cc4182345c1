SELECT *, n_windows / sum(n_windows) OVER same_context AS probability,
       n_windows ** 2 / sum(n_windows ** 2) OVER same_context AS tempered
FROM (SELECT window_text[38:] AS context, next_char, count(*) AS n_windows FROM {{char_windows}} GROUP BY ALL)
WINDOW same_context AS (PARTITION BY context)
