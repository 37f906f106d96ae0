-- Lateness of the eligible, paid ledger entries that have a settlement date, per customer.
WITH paid AS (
    SELECT DISTINCT EC_No, CT_Num, EC_Montant, EC_DateRegle - EC_Echeance AS late
    FROM ledger_entries
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
      AND EC_StatusRegle = 1 AND EC_DateRegle > DATE '1900-01-01'
)
SELECT CT_Num AS customer_sage_id, count(*) AS paid_due_dates, CAST(sum(EC_Montant) AS DECIMAL(25, 2)) AS paid_amount,
       count(*) FILTER (late > 0) AS late_due_dates, count(*) FILTER (late > 30) AS overdue_due_dates,
       avg(late) AS mean_days_late, CAST(median(late) AS DOUBLE) AS median_days_late
FROM paid GROUP BY CT_Num
