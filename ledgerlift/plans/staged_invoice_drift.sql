WITH m AS (
    SELECT DISTINCT DO_Piece AS sage_id, DO_Piece AS invoice_number, DO_Tiers AS customer_sage_id,
           coalesce(DO_Ref, '') AS reference, CASE WHEN DO_Type = 6 THEN 'credit_note' ELSE 'invoice' END AS type,
           DO_Date AS invoice_date, 'XOF' AS currency, DO_TotalTTC AS total_amount, coalesce(DO_Ref, '') AS notes,
           coalesce(cbCreateur, 'SAGE') AS created_by
    FROM doc_headers
), d AS (
    SELECT s.id, s.sage_id, s.synced, list_filter([
        CASE WHEN s.created_by IS DISTINCT FROM m.created_by THEN 'created_by' END,
        CASE WHEN s.currency IS DISTINCT FROM m.currency THEN 'currency' END,
        CASE WHEN s.customer_sage_id IS DISTINCT FROM m.customer_sage_id THEN 'customer_sage_id' END,
        CASE WHEN s.invoice_date IS DISTINCT FROM m.invoice_date THEN 'invoice_date' END,
        CASE WHEN s.invoice_number IS DISTINCT FROM m.invoice_number THEN 'invoice_number' END,
        CASE WHEN s.notes IS DISTINCT FROM m.notes THEN 'notes' END,
        CASE WHEN s.reference IS DISTINCT FROM m.reference THEN 'reference' END,
        CASE WHEN s.sage_id IS DISTINCT FROM m.sage_id THEN 'sage_id' END,
        CASE WHEN s.total_amount IS DISTINCT FROM m.total_amount THEN 'total_amount' END,
        CASE WHEN s.type IS DISTINCT FROM m.type THEN 'type' END], lambda x: x IS NOT NULL) AS differing_columns
    FROM outbox_invoices s JOIN m ON s.sage_id = m.sage_id
)
SELECT * FROM d WHERE len(differing_columns) > 0
