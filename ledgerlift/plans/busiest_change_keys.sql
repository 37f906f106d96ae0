WITH c AS (
    SELECT 'accounts' AS entity, CT_Num AS source_key, count(DISTINCT change_seq) AS changes FROM account_changes GROUP BY 2
    UNION ALL SELECT 'documents', DO_Piece, count(DISTINCT change_seq) FROM doc_header_changes GROUP BY 2
    UNION ALL SELECT 'entries', CAST(EC_No AS VARCHAR), count(DISTINCT change_seq) FROM entry_changes GROUP BY 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY entity ORDER BY changes DESC, source_key COLLATE "C") AS INTEGER) AS key_rank
    FROM c
)
SELECT entity, key_rank, source_key, changes FROM r WHERE key_rank <= 10
