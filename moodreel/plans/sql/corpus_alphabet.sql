SELECT (row_number() OVER (ORDER BY unicode(symbol)) - 1)::INT AS char_id, symbol, unicode(symbol) AS code_point
FROM (SELECT DISTINCT unnest(string_split(lower(text), '')) AS symbol FROM documents WHERE text <> '')
