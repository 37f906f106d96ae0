SELECT (SELECT count(*) FROM outbox_customers) AS customers_total,
       (SELECT count(*) FROM outbox_customers WHERE synced = true) AS customers_synced,
       (SELECT count(*) FROM outbox_customers WHERE synced = false OR synced IS NULL) AS customers_pending,
       (SELECT count(*) FROM outbox_invoices) AS invoices_total,
       (SELECT count(*) FROM outbox_invoices WHERE synced = true) AS invoices_synced,
       (SELECT count(*) FROM outbox_invoices WHERE synced = false OR synced IS NULL) AS invoices_pending,
       (SELECT count(*) FROM outbox_due_dates) AS due_dates_total,
       (SELECT count(*) FROM outbox_due_dates WHERE synced = true) AS due_dates_synced,
       (SELECT count(*) FROM outbox_due_dates WHERE synced = false OR synced IS NULL) AS due_dates_pending,
       (SELECT sum(total_amount) FROM outbox_invoices WHERE synced = false OR synced IS NULL) AS pending_amount
