WITH m AS (
    SELECT DISTINCT CT_Num AS sage_id, CT_Num AS code, CT_Intitule AS company_name, CT_Contact AS contact_name,
           CT_EMail AS email, CT_Telephone AS phone,
           coalesce(CT_Adresse, '') || ' ' || coalesce(CT_Complement, '') AS address,
           CAST(coalesce(N_CatTarif, 30) AS INTEGER) AS payment_delay, 'XOF' AS currency, CT_Encours AS credit_limit,
           30 AS max_days_overdue,
           CASE WHEN CT_Qualite = 'FIDELE' THEN 'low' WHEN CT_Qualite = 'PROSPECT' THEN 'medium' ELSE 'high' END AS risk_level,
           CT_Commentaire AS notes, coalesce(CT_Sommeil, 0) = 0 AS is_active
    FROM accounts
), d AS (
    SELECT s.id, s.sage_id, s.synced, list_filter([
        CASE WHEN s.address IS DISTINCT FROM m.address THEN 'address' END,
        CASE WHEN s.code IS DISTINCT FROM m.code THEN 'code' END,
        CASE WHEN s.company_name IS DISTINCT FROM m.company_name THEN 'company_name' END,
        CASE WHEN s.contact_name IS DISTINCT FROM m.contact_name THEN 'contact_name' END,
        CASE WHEN s.credit_limit IS DISTINCT FROM m.credit_limit THEN 'credit_limit' END,
        CASE WHEN s.currency IS DISTINCT FROM m.currency THEN 'currency' END,
        CASE WHEN s.email IS DISTINCT FROM m.email THEN 'email' END,
        CASE WHEN s.is_active IS DISTINCT FROM m.is_active THEN 'is_active' END,
        CASE WHEN s.max_days_overdue IS DISTINCT FROM m.max_days_overdue THEN 'max_days_overdue' END,
        CASE WHEN s.notes IS DISTINCT FROM m.notes THEN 'notes' END,
        CASE WHEN s.payment_delay IS DISTINCT FROM m.payment_delay THEN 'payment_delay' END,
        CASE WHEN s.phone IS DISTINCT FROM m.phone THEN 'phone' END,
        CASE WHEN s.risk_level IS DISTINCT FROM m.risk_level THEN 'risk_level' END,
        CASE WHEN s.sage_id IS DISTINCT FROM m.sage_id THEN 'sage_id' END], lambda x: x IS NOT NULL) AS differing_columns
    FROM outbox_customers s JOIN m ON s.sage_id = m.sage_id
)
SELECT * FROM d WHERE len(differing_columns) > 0
