SELECT 'customers' AS entity, id, sage_id AS business_key FROM outbox_customers WHERE synced = false OR synced IS NULL
UNION ALL
SELECT 'invoices', id, sage_id FROM outbox_invoices WHERE synced = false OR synced IS NULL
UNION ALL
SELECT 'due_dates', id, CAST(sage_ecriture_id AS VARCHAR) FROM outbox_due_dates WHERE synced = false OR synced IS NULL
