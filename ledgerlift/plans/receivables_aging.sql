-- Open staged receivables per customer, aged by days past due as of 2027-01-01.
WITH items AS (
    SELECT customer_sage_id,
           amount - coalesce(montant_regle, 0) AS open_amount,
           DATE '2027-01-01' - due_date AS late
    FROM outbox_due_dates
    WHERE coalesce(status_regle, 0) <> 1 AND amount - coalesce(montant_regle, 0) > 0
)
SELECT customer_sage_id,
       count(*) AS open_items,
       sum(open_amount) AS open_amount,
       coalesce(sum(open_amount) FILTER (WHERE late < 0), 0) AS current,
       coalesce(sum(open_amount) FILTER (WHERE late BETWEEN 0 AND 30), 0) AS overdue_0_30,
       coalesce(sum(open_amount) FILTER (WHERE late BETWEEN 31 AND 60), 0) AS overdue_31_60,
       coalesce(sum(open_amount) FILTER (WHERE late BETWEEN 61 AND 90), 0) AS overdue_61_90,
       coalesce(sum(open_amount) FILTER (WHERE late > 90), 0) AS overdue_over_90,
       CAST(max(late) FILTER (WHERE late > 0) AS INTEGER) AS max_days_late
FROM items GROUP BY customer_sage_id
