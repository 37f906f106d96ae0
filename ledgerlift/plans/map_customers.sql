-- Every account row as a staged customer: no filter, repeated rows stay repeated.
SELECT CT_Num AS sage_id,
       CT_Num AS code,
       CT_Intitule AS company_name,
       CT_Contact AS contact_name,
       CT_EMail AS email,
       CT_Telephone AS phone,
       coalesce(CT_Adresse, '') || ' ' || coalesce(CT_Complement, '') AS address,
       CAST(coalesce(N_CatTarif, 30) AS INTEGER) AS payment_delay,
       'XOF' AS currency,
       CT_Encours AS credit_limit,
       CAST(30 AS INTEGER) AS max_days_overdue,
       CASE WHEN CT_Qualite = 'FIDELE' THEN 'low'
            WHEN CT_Qualite = 'PROSPECT' THEN 'medium'
            ELSE 'high' END AS risk_level,
       CT_Commentaire AS notes,
       coalesce(CT_Sommeil, 0) = 0 AS is_active
FROM accounts
