SELECT id, sage_id, customer_sage_id, synced FROM outbox_invoices i
WHERE NOT EXISTS (SELECT 1 FROM outbox_customers c WHERE c.sage_id = i.customer_sage_id)
