SELECT 'outbox_customers' AS table_name, count(*) AS n_rows FROM outbox_customers
UNION ALL SELECT 'outbox_invoices', count(*) FROM outbox_invoices
UNION ALL SELECT 'outbox_due_dates', count(*) FROM outbox_due_dates
