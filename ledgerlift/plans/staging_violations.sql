-- Backfill candidates (mapped) against the staging NOT NULL and character-length rules.
WITH c AS (
    SELECT CT_Num AS k, CT_Num AS sage_id, CT_Num AS code, CT_Intitule AS company_name,
           CT_Contact AS contact_name, CT_EMail AS email, CT_Telephone AS phone
    FROM accounts WHERE starts_with(CT_Num, '411') AND CT_Intitule IS NOT NULL
), i AS (
    SELECT DO_Piece AS k, DO_Piece AS sage_id, DO_Tiers AS customer_sage_id, DO_Date AS invoice_date,
           DO_TotalTTC AS total_amount, coalesce(DO_Ref, '') AS reference, coalesce(cbCreateur, 'SAGE') AS created_by
    FROM doc_headers
    WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411') AND DO_Date >= DATE '2020-01-01' AND DO_TotalTTC > 0
), d AS (
    SELECT CAST(EC_No AS VARCHAR) AS k, substr(EC_Piece, 1, 50) AS invoice_sage_id, CT_Num AS customer_sage_id,
           EC_No AS sage_ecriture_id, EC_Echeance AS due_date, EC_Montant AS amount, EC_Reference AS reference
    FROM ledger_entries
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
)
SELECT 'customers' AS entity, k AS row_key, 'sage_id' AS column_name, 'not_null' AS violation, CAST(NULL AS INTEGER) AS value_length FROM c WHERE sage_id IS NULL
UNION ALL SELECT 'customers', k, 'sage_id', 'too_long', CAST(length(sage_id) AS INTEGER) FROM c WHERE length(sage_id) > 50
UNION ALL SELECT 'customers', k, 'code', 'too_long', CAST(length(code) AS INTEGER) FROM c WHERE length(code) > 50
UNION ALL SELECT 'customers', k, 'company_name', 'too_long', CAST(length(company_name) AS INTEGER) FROM c WHERE length(company_name) > 255
UNION ALL SELECT 'customers', k, 'contact_name', 'too_long', CAST(length(contact_name) AS INTEGER) FROM c WHERE length(contact_name) > 255
UNION ALL SELECT 'customers', k, 'email', 'too_long', CAST(length(email) AS INTEGER) FROM c WHERE length(email) > 255
UNION ALL SELECT 'customers', k, 'phone', 'too_long', CAST(length(phone) AS INTEGER) FROM c WHERE length(phone) > 50
UNION ALL SELECT 'invoices', k, 'sage_id', 'not_null', NULL FROM i WHERE sage_id IS NULL
UNION ALL SELECT 'invoices', k, 'invoice_number', 'not_null', NULL FROM i WHERE sage_id IS NULL
UNION ALL SELECT 'invoices', k, 'customer_sage_id', 'not_null', NULL FROM i WHERE customer_sage_id IS NULL
UNION ALL SELECT 'invoices', k, 'invoice_date', 'not_null', NULL FROM i WHERE invoice_date IS NULL
UNION ALL SELECT 'invoices', k, 'total_amount', 'not_null', NULL FROM i WHERE total_amount IS NULL
UNION ALL SELECT 'invoices', k, 'sage_id', 'too_long', CAST(length(sage_id) AS INTEGER) FROM i WHERE length(sage_id) > 50
UNION ALL SELECT 'invoices', k, 'invoice_number', 'too_long', CAST(length(sage_id) AS INTEGER) FROM i WHERE length(sage_id) > 50
UNION ALL SELECT 'invoices', k, 'customer_sage_id', 'too_long', CAST(length(customer_sage_id) AS INTEGER) FROM i WHERE length(customer_sage_id) > 50
UNION ALL SELECT 'invoices', k, 'reference', 'too_long', CAST(length(reference) AS INTEGER) FROM i WHERE length(reference) > 100
UNION ALL SELECT 'invoices', k, 'created_by', 'too_long', CAST(length(created_by) AS INTEGER) FROM i WHERE length(created_by) > 100
UNION ALL SELECT 'due_dates', k, 'invoice_sage_id', 'not_null', NULL FROM d WHERE invoice_sage_id IS NULL
UNION ALL SELECT 'due_dates', k, 'customer_sage_id', 'not_null', NULL FROM d WHERE customer_sage_id IS NULL
UNION ALL SELECT 'due_dates', k, 'sage_ecriture_id', 'not_null', NULL FROM d WHERE sage_ecriture_id IS NULL
UNION ALL SELECT 'due_dates', k, 'due_date', 'not_null', NULL FROM d WHERE due_date IS NULL
UNION ALL SELECT 'due_dates', k, 'amount', 'not_null', NULL FROM d WHERE amount IS NULL
UNION ALL SELECT 'due_dates', k, 'invoice_sage_id', 'too_long', CAST(length(invoice_sage_id) AS INTEGER) FROM d WHERE length(invoice_sage_id) > 50
UNION ALL SELECT 'due_dates', k, 'customer_sage_id', 'too_long', CAST(length(customer_sage_id) AS INTEGER) FROM d WHERE length(customer_sage_id) > 50
UNION ALL SELECT 'due_dates', k, 'reference', 'too_long', CAST(length(reference) AS INTEGER) FROM d WHERE length(reference) > 100
