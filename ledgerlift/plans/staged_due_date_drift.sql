WITH m AS (
    SELECT DISTINCT substr(EC_Piece, 1, 50) AS invoice_sage_id, CT_Num AS customer_sage_id,
           CAST(EC_No AS BIGINT) AS sage_ecriture_id, EC_Echeance AS due_date, EC_Montant AS amount,
           CAST(coalesce(EC_StatusRegle, 0) AS INTEGER) AS status_regle,
           coalesce(EC_MontantRegle, CAST(0 AS DECIMAL(15, 2))) AS montant_regle,
           CASE WHEN EC_DateRegle > DATE '1900-01-01' THEN EC_DateRegle END AS date_regle,
           EC_Reference AS reference
    FROM ledger_entries
), d AS (
    SELECT s.id, s.sage_ecriture_id, s.synced, list_filter([
        CASE WHEN s.amount IS DISTINCT FROM m.amount THEN 'amount' END,
        CASE WHEN s.customer_sage_id IS DISTINCT FROM m.customer_sage_id THEN 'customer_sage_id' END,
        CASE WHEN s.date_regle IS DISTINCT FROM m.date_regle THEN 'date_regle' END,
        CASE WHEN s.due_date IS DISTINCT FROM m.due_date THEN 'due_date' END,
        CASE WHEN s.invoice_sage_id IS DISTINCT FROM m.invoice_sage_id THEN 'invoice_sage_id' END,
        CASE WHEN s.montant_regle IS DISTINCT FROM m.montant_regle THEN 'montant_regle' END,
        CASE WHEN s.reference IS DISTINCT FROM m.reference THEN 'reference' END,
        CASE WHEN s.sage_ecriture_id IS DISTINCT FROM m.sage_ecriture_id THEN 'sage_ecriture_id' END,
        CASE WHEN s.status_regle IS DISTINCT FROM m.status_regle THEN 'status_regle' END], lambda x: x IS NOT NULL)
        AS differing_columns
    FROM outbox_due_dates s JOIN m ON s.sage_ecriture_id = m.sage_ecriture_id
)
SELECT * FROM d WHERE len(differing_columns) > 0
