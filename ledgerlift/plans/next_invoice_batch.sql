SELECT i.id, i.sage_id, i.invoice_number, i.customer_sage_id, i.reference, i.type, i.invoice_date, i.currency,
       i.total_amount, i.notes, i.created_by, l.due_dates
FROM outbox_invoices i
JOIN (
    SELECT invoice_sage_id,
           list({'due_date': strftime(due_date, '%Y-%m-%d'), 'amount': amount} ORDER BY due_date, amount) AS due_dates
    FROM outbox_due_dates WHERE synced = false OR synced IS NULL GROUP BY invoice_sage_id
) l ON l.invoice_sage_id = i.sage_id
WHERE i.synced = false OR i.synced IS NULL
ORDER BY i.invoice_date DESC, i.sage_id, i.id
LIMIT 50
