WITH t AS (
    SELECT 'customers' AS entity, sage_id AS business_key, id, synced FROM outbox_customers
    UNION ALL SELECT 'invoices', sage_id, id, synced FROM outbox_invoices
    UNION ALL SELECT 'due_dates', CAST(sage_ecriture_id AS VARCHAR), id, synced FROM outbox_due_dates
)
SELECT entity, business_key, count(*) AS n_rows, list_sort(list(id)) AS ids,
       count(*) FILTER (WHERE synced = false OR synced IS NULL) AS pending
FROM t GROUP BY entity, business_key HAVING count(*) >= 2
