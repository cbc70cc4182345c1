WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM post_messages
), checked AS (
    SELECT *, CASE WHEN regexp_full_match(doc ->> 'posted_at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime((doc ->> 'posted_at') || '+00', '%Y-%m-%d %H:%M:%S%z') END AS instant,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(doc, 'text') IS DISTINCT FROM 'VARCHAR' THEN 'no_text'
                WHEN instant IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM parsed
)
SELECT delivery_id, message_key, status,
       CASE WHEN status = 'ok' AND json_type(doc, 'id') LIKE '%BIGINT' THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
       CASE WHEN status = 'ok' AND json_type(doc, 'user_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'user_id' AS BIGINT) END AS user_id,
       CASE WHEN status = 'ok' THEN doc ->> 'text' END AS text,
       CASE WHEN status = 'ok' THEN instant END AS posted_at
FROM checked
