WITH markers AS (
    SELECT marker_no, ('2019-05-20 ' || clock || ':00+00')::TIMESTAMPTZ AS posted_at
    FROM (VALUES (1, '03:00'), (2, '03:18'), (3, '03:24'), (4, '03:36'), (5, '03:50'), (6, '04:05'), (7, '04:18'))
        AS listed (marker_no, clock)
)
SELECT * FROM markers LEFT JOIN {{sentiment_trend}} USING (posted_at)
