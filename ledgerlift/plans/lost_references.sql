WITH document AS (SELECT DISTINCT ON (DO_Piece) * FROM doc_headers), entry AS (SELECT DISTINCT ON (EC_No) * FROM ledger_entries
), used AS (
    SELECT 'document_account' AS reference, 'account' AS target, DO_Tiers AS lost_value, DO_TotalTTC AS amount FROM document
    UNION ALL SELECT 'entry_document', 'document', EC_Piece, EC_Montant FROM entry
    UNION ALL SELECT 'entry_account', 'account', CT_Num, EC_Montant FROM entry
), keys AS (
    SELECT DISTINCT 'account' AS target, CT_Num AS key FROM accounts UNION ALL SELECT 'document', DO_Piece FROM document
), loose AS (
    SELECT target, rtrim(translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS loose, list_sort(list(key)) AS candidates
    FROM keys GROUP BY ALL
)
SELECT reference, lost_value, candidates, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(25, 2)) AS amount
FROM used JOIN loose ON used.target = loose.target
    AND rtrim(translate(lost_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') = loose
WHERE NOT list_contains(candidates, lost_value)
GROUP BY ALL
