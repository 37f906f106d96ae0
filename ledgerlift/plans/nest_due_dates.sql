SELECT k.sage_id,
       coalesce(l.due_dates, []) AS due_dates,
       CAST(coalesce(len(l.due_dates), 0) AS INTEGER) AS n_due_dates
FROM (SELECT DISTINCT sage_id FROM outbox_invoices) k
LEFT JOIN (
    SELECT invoice_sage_id,
           list({'due_date': strftime(due_date, '%Y-%m-%d'), 'amount': amount} ORDER BY due_date, amount) AS due_dates
    FROM outbox_due_dates WHERE synced = false OR synced IS NULL GROUP BY invoice_sage_id
) l ON l.invoice_sage_id = k.sage_id
