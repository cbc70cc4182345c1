WITH pieces AS (
    SELECT doc_id, if(doc_id = min(doc_id) OVER (), '', ' ') || lower(text) AS piece
    FROM documents
    WHERE text IS NOT NULL
)
SELECT doc_id, (sum(length(piece)) OVER (ORDER BY doc_id) - length(piece))::BIGINT AS start_offset, piece FROM pieces
