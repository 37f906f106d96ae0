SELECT i.id, i.sage_id, i.invoice_date, count(*) AS pending_due_dates
FROM outbox_invoices i
JOIN outbox_due_dates d ON d.invoice_sage_id = i.sage_id AND (d.synced = false OR d.synced IS NULL)
WHERE i.synced = false OR i.synced IS NULL
GROUP BY i.id, i.sage_id, i.invoice_date
