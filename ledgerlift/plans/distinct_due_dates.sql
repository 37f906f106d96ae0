SELECT DISTINCT substr(EC_Piece, 1, 50) AS invoice_sage_id,
       CT_Num AS customer_sage_id,
       CAST(EC_No AS BIGINT) AS sage_ecriture_id,
       EC_Echeance AS due_date,
       EC_Montant AS amount,
       CAST(coalesce(EC_StatusRegle, 0) AS INTEGER) AS status_regle,
       coalesce(EC_MontantRegle, CAST(0 AS DECIMAL(15, 2))) AS montant_regle,
       CASE WHEN EC_DateRegle > DATE '1900-01-01' THEN EC_DateRegle END AS date_regle,
       EC_Reference AS reference
FROM ledger_entries
WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
