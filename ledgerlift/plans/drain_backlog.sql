-- Every pending customer is accepted; of the sendable invoices, those whose customer is staged.
WITH waiting AS (
    SELECT invoice_sage_id, count(*) AS n, sum(amount) AS total FROM outbox_due_dates
    WHERE synced IS DISTINCT FROM true GROUP BY invoice_sage_id
), sent AS (
    SELECT i.id, i.sage_id, i.synced, w.n, abs(i.total_amount - w.total) > 0.01 AS mismatched,
           CASE WHEN i.customer_sage_id IN (SELECT sage_id FROM outbox_customers WHERE sage_id IS NOT NULL)
                THEN 'created' ELSE 'error' END AS status
    FROM outbox_invoices i JOIN waiting w ON w.invoice_sage_id = i.sage_id
    WHERE i.synced IS DISTINCT FROM true
)
SELECT 'customers' AS entity, id, sage_id, 'created' AS status, CAST(NULL AS BIGINT) AS due_dates_sent,
       CAST(NULL AS BOOLEAN) AS mismatched, CASE WHEN sage_id IS NULL THEN synced ELSE true END AS synced
FROM outbox_customers WHERE synced IS DISTINCT FROM true
UNION ALL
SELECT 'invoices', id, sage_id, status, n, mismatched,
       CASE WHEN sage_id IN (SELECT sage_id FROM sent WHERE status = 'created') THEN true ELSE synced END
FROM sent
