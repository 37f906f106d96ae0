-- Staged rows that differ from their eligible source row, rows to add, and what has to be sent again with them.
WITH map_c AS (
    SELECT CT_Num AS sage_id, CT_Num AS code, CT_Intitule AS company_name, CT_Contact AS contact_name,
           CT_EMail AS email, CT_Telephone AS phone,
           coalesce(CT_Adresse, '') || ' ' || coalesce(CT_Complement, '') AS address,
           CAST(coalesce(N_CatTarif, 30) AS INTEGER) AS payment_delay, 'XOF' AS currency, CT_Encours AS credit_limit,
           30 AS max_days_overdue,
           CASE WHEN CT_Qualite = 'FIDELE' THEN 'low' WHEN CT_Qualite = 'PROSPECT' THEN 'medium' ELSE 'high' END AS risk_level,
           CT_Commentaire AS notes, coalesce(CT_Sommeil, 0) = 0 AS is_active
    FROM accounts WHERE starts_with(CT_Num, '411')
), map_i AS (
    SELECT DO_Piece AS sage_id, DO_Piece AS invoice_number, DO_Tiers AS customer_sage_id, coalesce(DO_Ref, '') AS reference,
           'invoice' AS type, DO_Date AS invoice_date, 'XOF' AS currency, DO_TotalTTC AS total_amount,
           coalesce(DO_Ref, '') AS notes, coalesce(cbCreateur, 'SAGE') AS created_by
    FROM doc_headers WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411')
), map_d AS (
    SELECT DISTINCT substr(EC_Piece, 1, 50) AS invoice_sage_id, CT_Num AS customer_sage_id,
           CAST(EC_No AS BIGINT) AS sage_ecriture_id, EC_Echeance AS due_date, EC_Montant AS amount,
           CAST(coalesce(EC_StatusRegle, 0) AS INTEGER) AS status_regle,
           coalesce(EC_MontantRegle, CAST(0 AS DECIMAL(15, 2))) AS montant_regle,
           CASE WHEN EC_DateRegle > DATE '1900-01-01' THEN EC_DateRegle END AS date_regle, EC_Reference AS reference
    FROM ledger_entries
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
), rules_c AS (
    SELECT m AS new, coalesce(length(sage_id) > 50 OR length(company_name) > 255 OR length(contact_name) > 255
                              OR length(email) > 255 OR length(phone) > 50, false) AS broken
    FROM map_c m
), rules_i AS (
    SELECT m AS new, invoice_date IS NULL OR total_amount IS NULL OR coalesce(
               length(sage_id) > 50 OR length(customer_sage_id) > 50 OR length(reference) > 100 OR length(created_by) > 100,
               false) AS broken
    FROM map_i m
), rules_d AS (
    SELECT m AS new, invoice_sage_id IS NULL OR coalesce(length(customer_sage_id) > 50 OR length(reference) > 100, false) AS broken
    FROM map_d m
), old_c AS (
    SELECT id, s.sage_id, synced, bool_or(broken) AS broken
    FROM outbox_customers s JOIN rules_c r ON r.new.sage_id = s.sage_id
    WHERE row(s.code, s.company_name, s.contact_name, s.email, s.phone, s.address, s.payment_delay, s.currency,
              s.credit_limit, s.max_days_overdue, s.risk_level, s.notes, s.is_active) IS DISTINCT FROM
          row(new.code, new.company_name, new.contact_name, new.email, new.phone, new.address, new.payment_delay,
              new.currency, new.credit_limit, new.max_days_overdue, new.risk_level, new.notes, new.is_active)
    GROUP BY ALL
), old_i AS (
    SELECT id, s.sage_id, synced, bool_or(broken) AS broken
    FROM outbox_invoices s JOIN rules_i r ON r.new.sage_id = s.sage_id
    WHERE row(s.invoice_number, s.customer_sage_id, s.reference, s.type, s.invoice_date, s.currency, s.total_amount,
              s.notes, s.created_by) IS DISTINCT FROM
          row(new.invoice_number, new.customer_sage_id, new.reference, new.type, new.invoice_date, new.currency,
              new.total_amount, new.notes, new.created_by)
    GROUP BY ALL
), old_d AS (
    SELECT id, s.sage_ecriture_id, synced, new.invoice_sage_id AS moved_to, bool_or(broken) AS broken
    FROM outbox_due_dates s JOIN rules_d r ON r.new.sage_ecriture_id = s.sage_ecriture_id
    WHERE row(s.invoice_sage_id, s.customer_sage_id, s.due_date, s.amount, s.status_regle, s.montant_regle,
              s.date_regle, s.reference) IS DISTINCT FROM
          row(new.invoice_sage_id, new.customer_sage_id, new.due_date, new.amount, new.status_regle,
              new.montant_regle, new.date_regle, new.reference)
    GROUP BY ALL
), new_c AS (
    SELECT new.sage_id AS sage_id, broken FROM rules_c
    WHERE new.company_name IS NOT NULL AND new.sage_id NOT IN (SELECT sage_id FROM outbox_customers WHERE sage_id IS NOT NULL)
), new_i AS (
    SELECT new.sage_id AS sage_id, broken FROM rules_i
    WHERE new.invoice_date >= DATE '2020-01-01' AND new.total_amount > 0
      AND new.sage_id NOT IN (SELECT sage_id FROM outbox_invoices WHERE sage_id IS NOT NULL)
), new_d AS (
    SELECT new.sage_ecriture_id AS sage_ecriture_id, new.invoice_sage_id AS invoice_sage_id, broken FROM rules_d
    WHERE new.sage_ecriture_id NOT IN (SELECT sage_ecriture_id FROM outbox_due_dates WHERE sage_ecriture_id IS NOT NULL)
      AND new.invoice_sage_id IN (SELECT sage_id FROM outbox_invoices UNION ALL SELECT sage_id FROM new_i WHERE NOT broken)
), changed AS (
    SELECT sage_id FROM old_i WHERE NOT broken UNION SELECT sage_id FROM new_i WHERE NOT broken
    UNION SELECT moved_to FROM old_d WHERE NOT broken UNION SELECT invoice_sage_id FROM new_d WHERE NOT broken
)
SELECT 'customers' AS entity, sage_id AS business_key, CASE WHEN broken THEN 'quarantined' ELSE 'refreshed' END AS action FROM old_c
UNION ALL SELECT 'customers', sage_id, CASE WHEN broken THEN 'quarantined' ELSE 'added' END FROM new_c
UNION ALL SELECT 'invoices', sage_id, CASE WHEN broken THEN 'quarantined' ELSE 'refreshed' END FROM old_i
UNION ALL SELECT 'invoices', sage_id, CASE WHEN broken THEN 'quarantined' ELSE 'added' END FROM new_i
UNION ALL SELECT 'due_dates', CAST(sage_ecriture_id AS VARCHAR), CASE WHEN broken THEN 'quarantined' ELSE 'refreshed' END FROM old_d
UNION ALL SELECT 'due_dates', CAST(sage_ecriture_id AS VARCHAR), CASE WHEN broken THEN 'quarantined' ELSE 'added' END FROM new_d
UNION ALL SELECT 'invoices', sage_id, 'requeued' FROM outbox_invoices
WHERE synced AND sage_id IN (FROM changed) AND id NOT IN (SELECT id FROM old_i)
UNION ALL SELECT 'due_dates', CAST(sage_ecriture_id AS VARCHAR), 'requeued' FROM outbox_due_dates
WHERE synced AND invoice_sage_id IN (FROM changed) AND id NOT IN (SELECT id FROM old_d)
