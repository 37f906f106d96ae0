-- Staged customers' highest staged credit limit against their open staged receivables.
WITH limits AS (SELECT sage_id, max(credit_limit) AS credit_limit FROM outbox_customers GROUP BY sage_id),
     exposure AS (
    SELECT customer_sage_id, sum(amount - coalesce(montant_regle, 0)) AS open_amount
    FROM outbox_due_dates
    WHERE coalesce(status_regle, 0) <> 1 AND amount - coalesce(montant_regle, 0) > 0
    GROUP BY customer_sage_id
)
SELECT l.sage_id AS customer_sage_id, l.credit_limit, coalesce(e.open_amount, 0) AS open_amount,
       l.credit_limit - coalesce(e.open_amount, 0) AS headroom,
       coalesce(coalesce(e.open_amount, 0) > l.credit_limit, false) AS over_limit
FROM limits l LEFT JOIN exposure e ON e.customer_sage_id = l.sage_id
