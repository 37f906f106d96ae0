WITH a AS (SELECT DISTINCT CT_Num, coalesce(starts_with(CT_Num, '411'), false) AS ok FROM accounts),
     h AS (SELECT DISTINCT DO_Piece, coalesce(DO_Type = 7 AND starts_with(DO_Tiers, '411'), false) AS ok FROM doc_headers),
     e AS (SELECT DISTINCT EC_No, coalesce(N_Reglement = 1 AND starts_with(CT_Num, '411')
                                           AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0, false) AS ok
           FROM ledger_entries),
     r AS (
    SELECT 'customers' AS entity, s.id, s.sage_id AS business_key,
           CASE WHEN a.CT_Num IS NULL THEN 'missing' WHEN NOT a.ok THEN 'ineligible' END AS reason
    FROM outbox_customers s LEFT JOIN a ON a.CT_Num = s.sage_id
    UNION ALL
    SELECT 'invoices', s.id, s.sage_id,
           CASE WHEN h.DO_Piece IS NULL THEN 'missing' WHEN NOT h.ok THEN 'ineligible' END
    FROM outbox_invoices s LEFT JOIN h ON h.DO_Piece = s.sage_id
    UNION ALL
    SELECT 'due_dates', s.id, CAST(s.sage_ecriture_id AS VARCHAR),
           CASE WHEN e.EC_No IS NULL THEN 'missing' WHEN NOT e.ok THEN 'ineligible' END
    FROM outbox_due_dates s LEFT JOIN e ON e.EC_No = s.sage_ecriture_id
)
SELECT * FROM r WHERE reason IS NOT NULL
