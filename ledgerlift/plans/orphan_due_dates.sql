SELECT id, sage_ecriture_id, invoice_sage_id, customer_sage_id, synced FROM outbox_due_dates d
WHERE NOT EXISTS (SELECT 1 FROM outbox_invoices i WHERE i.sage_id = d.invoice_sage_id)
