SELECT id, sage_id, code, company_name, contact_name, email, phone, address, payment_delay, currency,
       credit_limit, max_days_overdue, risk_level, notes, is_active
FROM outbox_customers
WHERE synced = false OR synced IS NULL
ORDER BY id
LIMIT 50
