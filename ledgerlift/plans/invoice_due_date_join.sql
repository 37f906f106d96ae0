SELECT i.id AS invoice_id, i.sage_id, i.total_amount, i.invoice_date,
       d.id AS due_date_id, d.amount, d.due_date, d.synced AS synced_due
FROM outbox_invoices i
LEFT JOIN outbox_due_dates d ON d.invoice_sage_id = i.sage_id
