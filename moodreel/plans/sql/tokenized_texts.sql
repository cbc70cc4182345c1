-- The rows of the including statement's `texts`, with the cleaned text and its tokens.
SELECT *, regexp_extract_all(clean_text, '[^ \t\n!-&(-/:-@\[-`{-~]+') AS tokens
FROM (
    SELECT * EXCLUDE (no_links, no_names),
           regexp_replace(lower(replace(no_names, 'RT', '')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
               AS clean_text
    FROM (
        SELECT *, regexp_replace(coalesce(text, ''), 'http[^\pZ\t-\r\x85]+', '', 'g') AS no_links,
               regexp_replace(regexp_replace(no_links, '@[A-Za-z0-9]+', '', 'g'), '#[A-Za-z0-9]+', '', 'g') AS no_names
        FROM texts
    )
)
