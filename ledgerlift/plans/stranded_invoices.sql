SELECT i.id, i.sage_id, i.total_amount,
       (SELECT count(*) FROM outbox_due_dates d WHERE d.invoice_sage_id = i.sage_id) AS due_dates
FROM outbox_invoices i
WHERE (i.synced = false OR i.synced IS NULL)
  AND NOT EXISTS (SELECT 1 FROM outbox_due_dates d
                  WHERE d.invoice_sage_id = i.sage_id AND (d.synced = false OR d.synced IS NULL))
