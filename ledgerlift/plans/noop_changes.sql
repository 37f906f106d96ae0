WITH a AS (
    SELECT DISTINCT change_seq, CT_Num, CT_Intitule, CT_Contact, CT_EMail, CT_Telephone, CT_Adresse, CT_Complement,
           N_CatTarif, CT_Encours, CT_Qualite, CT_Commentaire, CT_Sommeil FROM account_changes
), ap AS (
    SELECT *, lag({'a': CT_Intitule, 'b': CT_Contact, 'c': CT_EMail, 'd': CT_Telephone, 'e': CT_Adresse,
                   'f': CT_Complement, 'g': N_CatTarif, 'h': CT_Encours, 'i': CT_Qualite, 'j': CT_Commentaire,
                   'k': CT_Sommeil}) OVER (PARTITION BY CT_Num ORDER BY change_seq) AS prev,
           {'a': CT_Intitule, 'b': CT_Contact, 'c': CT_EMail, 'd': CT_Telephone, 'e': CT_Adresse,
            'f': CT_Complement, 'g': N_CatTarif, 'h': CT_Encours, 'i': CT_Qualite, 'j': CT_Commentaire,
            'k': CT_Sommeil} AS cur,
           row_number() OVER (PARTITION BY CT_Num ORDER BY change_seq) AS rn
    FROM a
), d AS (
    SELECT DISTINCT change_seq, DO_Piece, DO_Tiers, DO_Ref, DO_Type, DO_Date, DO_TotalTTC, cbCreateur
    FROM doc_header_changes
), dp AS (
    SELECT *, lag({'a': DO_Tiers, 'b': DO_Ref, 'c': DO_Type, 'd': DO_Date, 'e': DO_TotalTTC, 'f': cbCreateur})
              OVER (PARTITION BY DO_Piece ORDER BY change_seq) AS prev,
           {'a': DO_Tiers, 'b': DO_Ref, 'c': DO_Type, 'd': DO_Date, 'e': DO_TotalTTC, 'f': cbCreateur} AS cur,
           row_number() OVER (PARTITION BY DO_Piece ORDER BY change_seq) AS rn
    FROM d
), e AS (
    SELECT DISTINCT change_seq, EC_No, EC_Piece, CT_Num, EC_Echeance, EC_Montant, EC_StatusRegle, EC_MontantRegle,
           EC_DateRegle, EC_Reference, N_Reglement FROM entry_changes
), ep AS (
    SELECT *, lag({'a': EC_Piece, 'b': CT_Num, 'c': EC_Echeance, 'd': EC_Montant, 'e': EC_StatusRegle,
                   'f': EC_MontantRegle, 'g': EC_DateRegle, 'h': EC_Reference, 'i': N_Reglement})
              OVER (PARTITION BY EC_No ORDER BY change_seq) AS prev,
           {'a': EC_Piece, 'b': CT_Num, 'c': EC_Echeance, 'd': EC_Montant, 'e': EC_StatusRegle,
            'f': EC_MontantRegle, 'g': EC_DateRegle, 'h': EC_Reference, 'i': N_Reglement} AS cur,
           row_number() OVER (PARTITION BY EC_No ORDER BY change_seq) AS rn
    FROM e
)
SELECT 'accounts' AS entity, change_seq, CT_Num AS source_key FROM ap WHERE rn > 1 AND cur IS NOT DISTINCT FROM prev
UNION ALL SELECT 'documents', change_seq, DO_Piece FROM dp WHERE rn > 1 AND cur IS NOT DISTINCT FROM prev
UNION ALL SELECT 'entries', change_seq, CAST(EC_No AS VARCHAR) FROM ep WHERE rn > 1 AND cur IS NOT DISTINCT FROM prev
