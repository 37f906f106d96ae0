-- Summary of the three insert-only loads on the given outbox tables (due dates see the new invoices).
WITH new_c AS (
    SELECT CT_Num, CT_Intitule, CT_Contact, CT_EMail, CT_Telephone FROM accounts
    WHERE starts_with(CT_Num, '411') AND CT_Intitule IS NOT NULL
      AND CT_Num NOT IN (SELECT sage_id FROM outbox_customers)
), new_i AS (
    SELECT DO_Piece, DO_Tiers, DO_Ref, cbCreateur FROM doc_headers
    WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411') AND DO_Date >= DATE '2020-01-01' AND DO_TotalTTC > 0
      AND DO_Piece NOT IN (SELECT sage_id FROM outbox_invoices)
), new_d AS (
    SELECT DISTINCT substr(EC_Piece, 1, 50) AS invoice_sage_id, CT_Num, EC_No, EC_Echeance, EC_Montant,
           coalesce(EC_StatusRegle, 0), coalesce(EC_MontantRegle, 0),
           CASE WHEN EC_DateRegle > DATE '1900-01-01' THEN EC_DateRegle END, EC_Reference AS reference
    FROM ledger_entries
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
      AND EC_No NOT IN (SELECT sage_ecriture_id FROM outbox_due_dates)
      AND substr(EC_Piece, 1, 50) IN (SELECT sage_id FROM outbox_invoices UNION ALL SELECT DO_Piece FROM new_i)
), bad AS (
    -- One row per value to add that breaks a staging rule.
    SELECT 1 FROM new_c WHERE length(CT_Num) > 50
    UNION ALL SELECT 1 FROM new_c WHERE length(CT_Num) > 50
    UNION ALL SELECT 1 FROM new_c WHERE length(CT_Intitule) > 255
    UNION ALL SELECT 1 FROM new_c WHERE length(CT_Contact) > 255
    UNION ALL SELECT 1 FROM new_c WHERE length(CT_EMail) > 255
    UNION ALL SELECT 1 FROM new_c WHERE length(CT_Telephone) > 50
    UNION ALL SELECT 1 FROM new_i WHERE length(DO_Piece) > 50
    UNION ALL SELECT 1 FROM new_i WHERE length(DO_Piece) > 50
    UNION ALL SELECT 1 FROM new_i WHERE length(DO_Tiers) > 50
    UNION ALL SELECT 1 FROM new_i WHERE length(DO_Ref) > 100
    UNION ALL SELECT 1 FROM new_i WHERE length(cbCreateur) > 100
    UNION ALL SELECT 1 FROM new_d WHERE invoice_sage_id IS NULL
    UNION ALL SELECT 1 FROM new_d WHERE length(CT_Num) > 50
    UNION ALL SELECT 1 FROM new_d WHERE length(reference) > 100
), n AS (
    SELECT (SELECT count(*) FROM new_c) AS c, (SELECT count(*) FROM new_i) AS i, (SELECT count(*) FROM new_d) AS d,
           (SELECT count(*) FROM bad) AS violations
), added AS (
    SELECT *, CASE WHEN violations = 0 THEN 1 ELSE 0 END AS loaded FROM n
)
SELECT 'RÉSUMÉ SYNCHRONISATION' AS label,
       c * loaded AS customers_added, i * loaded AS invoices_added, d * loaded AS due_dates_added,
       (SELECT count(*) FROM outbox_customers) + c * loaded AS customers_total,
       (SELECT count(*) FROM outbox_invoices) + i * loaded AS invoices_total,
       (SELECT count(*) FROM outbox_due_dates) + d * loaded AS due_dates_total,
       (SELECT count(*) FROM outbox_customers WHERE synced = false) + c * loaded AS customers_unsynced,
       (SELECT count(*) FROM outbox_invoices WHERE synced = false) + i * loaded AS invoices_unsynced,
       (SELECT count(*) FROM outbox_due_dates WHERE synced = false) + d * loaded AS due_dates_unsynced,
       loaded = 0 AS refused, c AS customers_candidates, i AS invoices_candidates, d AS due_dates_candidates, violations
FROM added
