-- Per staged invoice row: due, settled and open amounts of its staged due dates.
WITH d AS (
    SELECT invoice_sage_id, count(*) AS n, sum(amount) AS due, 
           sum(CASE WHEN status_regle = 1 THEN greatest(amount, coalesce(montant_regle, 0)) ELSE coalesce(montant_regle, 0) END) AS settled,
           count(*) FILTER (WHERE coalesce(status_regle, 0) = 1) AS paid
    FROM outbox_due_dates GROUP BY invoice_sage_id
)
SELECT i.id, i.sage_id, i.total_amount,
       coalesce(d.n, 0) AS due_dates,
       coalesce(d.due, 0) AS due_total,
       coalesce(d.settled, 0) AS settled_total,
       coalesce(d.due, 0) - coalesce(d.settled, 0) AS open_total,
       CASE WHEN coalesce(d.due, 0) <> 0 THEN round(CAST(coalesce(d.settled, 0) AS DOUBLE) / CAST(d.due AS DOUBLE), 4) END
           AS settled_share,
       coalesce(d.n > 0 AND d.paid = d.n, false) AS fully_settled
FROM outbox_invoices i LEFT JOIN d ON d.invoice_sage_id = i.sage_id
