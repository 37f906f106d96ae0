WITH i AS (
    SELECT customer_sage_id, count(*) AS pending_invoices, sum(total_amount) AS pending_amount,
           min(invoice_date) AS oldest_pending_invoice
    FROM outbox_invoices WHERE synced = false OR synced IS NULL GROUP BY customer_sage_id
), d AS (
    SELECT customer_sage_id, count(*) AS pending_due_dates
    FROM outbox_due_dates WHERE synced = false OR synced IS NULL GROUP BY customer_sage_id
)
SELECT coalesce(i.customer_sage_id, d.customer_sage_id) AS customer_sage_id,
       coalesce(i.pending_invoices, 0) AS pending_invoices,
       i.pending_amount,
       coalesce(d.pending_due_dates, 0) AS pending_due_dates,
       i.oldest_pending_invoice
FROM i FULL OUTER JOIN d ON i.customer_sage_id = d.customer_sage_id
