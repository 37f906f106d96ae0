WITH ok AS (
    SELECT * FROM entry_changes
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
      AND EC_Piece IS NOT NULL
      AND NOT (coalesce(length(CT_Num) > 50, false) OR coalesce(length(EC_Reference) > 100, false))
), last AS (SELECT EC_No AS k, max(change_seq) AS s FROM ok GROUP BY EC_No)
SELECT DISTINCT change_seq, change_ts, change_op, EC_No, EC_Piece, CT_Num, EC_Echeance, EC_Montant, EC_StatusRegle,
       EC_MontantRegle, EC_DateRegle, EC_Reference, N_Reglement
FROM ok JOIN last ON ok.EC_No = last.k AND ok.change_seq = last.s
