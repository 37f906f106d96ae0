SELECT i.id, i.sage_id, i.total_amount, s.due_total, i.total_amount - s.due_total AS gap,
       abs(i.total_amount - s.due_total) > 0.01 AS flagged
FROM outbox_invoices i
JOIN (SELECT invoice_sage_id, sum(amount) AS due_total FROM outbox_due_dates
      WHERE synced = false OR synced IS NULL GROUP BY invoice_sage_id) s ON s.invoice_sage_id = i.sage_id
WHERE i.synced = false OR i.synced IS NULL
