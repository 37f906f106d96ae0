SELECT DISTINCT CAST(EC_No AS BIGINT) AS EC_No,
       coalesce(N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01'
                AND EC_Montant > 0, false) AS eligible
FROM ledger_entries
