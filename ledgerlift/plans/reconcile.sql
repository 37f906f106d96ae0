-- Group the invoice / due-date left join by the four invoice columns, as the backfill report does.
SELECT i.sage_id, i.customer_sage_id, i.invoice_date, i.total_amount,
       count(d.id) AS due_date_count,
       sum(d.amount) AS due_date_total,
       i.total_amount - sum(d.amount) AS gap,
       CASE WHEN sum(d.amount) IS NULL THEN NULL
            WHEN abs(i.total_amount - sum(d.amount)) < 1 THEN 'OK'
            ELSE 'DIFFERENCE' END AS status
FROM outbox_invoices i
LEFT JOIN outbox_due_dates d ON d.invoice_sage_id = i.sage_id
GROUP BY i.sage_id, i.customer_sage_id, i.invoice_date, i.total_amount
