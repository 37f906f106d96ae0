-- Each change next to the previous one of its key; those that alter no value open no version.
WITH compared AS (
    SELECT 'accounts' AS entity, CAST(CT_Num AS VARCHAR) AS source_key, change_seq, change_ts,
           row_number() OVER w AS place, [
           CASE WHEN CT_Intitule IS DISTINCT FROM lag(CT_Intitule) OVER w THEN 'CT_Intitule' END,
           CASE WHEN CT_Contact IS DISTINCT FROM lag(CT_Contact) OVER w THEN 'CT_Contact' END,
           CASE WHEN CT_EMail IS DISTINCT FROM lag(CT_EMail) OVER w THEN 'CT_EMail' END,
           CASE WHEN CT_Telephone IS DISTINCT FROM lag(CT_Telephone) OVER w THEN 'CT_Telephone' END,
           CASE WHEN CT_Adresse IS DISTINCT FROM lag(CT_Adresse) OVER w THEN 'CT_Adresse' END,
           CASE WHEN CT_Complement IS DISTINCT FROM lag(CT_Complement) OVER w THEN 'CT_Complement' END,
           CASE WHEN N_CatTarif IS DISTINCT FROM lag(N_CatTarif) OVER w THEN 'N_CatTarif' END,
           CASE WHEN CT_Encours IS DISTINCT FROM lag(CT_Encours) OVER w THEN 'CT_Encours' END,
           CASE WHEN CT_Qualite IS DISTINCT FROM lag(CT_Qualite) OVER w THEN 'CT_Qualite' END,
           CASE WHEN CT_Commentaire IS DISTINCT FROM lag(CT_Commentaire) OVER w THEN 'CT_Commentaire' END,
           CASE WHEN CT_Sommeil IS DISTINCT FROM lag(CT_Sommeil) OVER w THEN 'CT_Sommeil' END
           ] AS tests
    FROM (SELECT DISTINCT * EXCLUDE (captured_at, change_op) FROM account_changes) WINDOW w AS (PARTITION BY CT_Num ORDER BY change_seq)
    UNION ALL
    SELECT 'documents' AS entity, CAST(DO_Piece AS VARCHAR) AS source_key, change_seq, change_ts,
           row_number() OVER w AS place, [
           CASE WHEN DO_Tiers IS DISTINCT FROM lag(DO_Tiers) OVER w THEN 'DO_Tiers' END,
           CASE WHEN DO_Ref IS DISTINCT FROM lag(DO_Ref) OVER w THEN 'DO_Ref' END,
           CASE WHEN DO_Type IS DISTINCT FROM lag(DO_Type) OVER w THEN 'DO_Type' END,
           CASE WHEN DO_Date IS DISTINCT FROM lag(DO_Date) OVER w THEN 'DO_Date' END,
           CASE WHEN DO_TotalTTC IS DISTINCT FROM lag(DO_TotalTTC) OVER w THEN 'DO_TotalTTC' END,
           CASE WHEN cbCreateur IS DISTINCT FROM lag(cbCreateur) OVER w THEN 'cbCreateur' END
           ] AS tests
    FROM (SELECT DISTINCT * EXCLUDE (captured_at, change_op) FROM doc_header_changes) WINDOW w AS (PARTITION BY DO_Piece ORDER BY change_seq)
    UNION ALL
    SELECT 'entries' AS entity, CAST(EC_No AS VARCHAR) AS source_key, change_seq, change_ts,
           row_number() OVER w AS place, [
           CASE WHEN EC_Piece IS DISTINCT FROM lag(EC_Piece) OVER w THEN 'EC_Piece' END,
           CASE WHEN CT_Num IS DISTINCT FROM lag(CT_Num) OVER w THEN 'CT_Num' END,
           CASE WHEN EC_Echeance IS DISTINCT FROM lag(EC_Echeance) OVER w THEN 'EC_Echeance' END,
           CASE WHEN EC_Montant IS DISTINCT FROM lag(EC_Montant) OVER w THEN 'EC_Montant' END,
           CASE WHEN EC_StatusRegle IS DISTINCT FROM lag(EC_StatusRegle) OVER w THEN 'EC_StatusRegle' END,
           CASE WHEN EC_MontantRegle IS DISTINCT FROM lag(EC_MontantRegle) OVER w THEN 'EC_MontantRegle' END,
           CASE WHEN EC_DateRegle IS DISTINCT FROM lag(EC_DateRegle) OVER w THEN 'EC_DateRegle' END,
           CASE WHEN EC_Reference IS DISTINCT FROM lag(EC_Reference) OVER w THEN 'EC_Reference' END,
           CASE WHEN N_Reglement IS DISTINCT FROM lag(N_Reglement) OVER w THEN 'N_Reglement' END
           ] AS tests
    FROM (SELECT DISTINCT * EXCLUDE (captured_at, change_op) FROM entry_changes) WINDOW w AS (PARTITION BY EC_No ORDER BY change_seq)
), opened AS (
    SELECT *, CASE WHEN place = 1 THEN CAST([] AS VARCHAR[])
                   ELSE list_sort(list_filter(tests, lambda x: x IS NOT NULL)) END AS changed_columns
    FROM compared
)
SELECT entity, source_key, CAST(row_number() OVER w AS INTEGER) AS version_no, change_seq, change_ts AS valid_from,
       lead(change_ts) OVER w AS valid_to, changed_columns
FROM opened WHERE place = 1 OR len(changed_columns) > 0
WINDOW w AS (PARTITION BY entity, source_key ORDER BY change_seq)
