-- Merge-eligible changes whose mapped customer row fits the staging table, last one per account.
WITH ok AS (
    SELECT * FROM account_changes
    WHERE starts_with(CT_Num, '411')
      AND NOT (coalesce(length(CT_Num) > 50, false) OR coalesce(length(CT_Intitule) > 255, false)
               OR coalesce(length(CT_Contact) > 255, false) OR coalesce(length(CT_EMail) > 255, false)
               OR coalesce(length(CT_Telephone) > 50, false))
), last AS (SELECT CT_Num AS k, max(change_seq) AS s FROM ok GROUP BY CT_Num)
SELECT DISTINCT change_seq, change_ts, change_op, CT_Num, CT_Intitule, CT_Contact, CT_EMail, CT_Telephone,
       CT_Adresse, CT_Complement, N_CatTarif, CT_Encours, CT_Qualite, CT_Commentaire, CT_Sommeil
FROM ok JOIN last ON ok.CT_Num = last.k AND ok.change_seq = last.s
