WITH t AS (
    SELECT 'customers' AS entity, sync_date FROM outbox_customers WHERE synced = true AND sync_date IS NOT NULL
    UNION ALL SELECT 'invoices', sync_date FROM outbox_invoices WHERE synced = true AND sync_date IS NOT NULL
    UNION ALL SELECT 'due_dates', sync_date FROM outbox_due_dates WHERE synced = true AND sync_date IS NOT NULL
)
SELECT entity, CAST(sync_date AS DATE) AS sync_day, count(*) AS n_rows FROM t GROUP BY ALL
