WITH r AS (
    SELECT sum(d.amount) AS s, i.total_amount AS t
    FROM outbox_invoices i
    LEFT JOIN outbox_due_dates d ON d.invoice_sage_id = i.sage_id
    GROUP BY i.sage_id, i.customer_sage_id, i.invoice_date, i.total_amount
)
SELECT count(*) FILTER (WHERE s IS NOT NULL AND abs(t - s) < 1) AS ok,
       count(*) FILTER (WHERE s IS NOT NULL AND abs(t - s) >= 1) AS difference,
       count(*) FILTER (WHERE s IS NULL) AS no_due_dates
FROM r
