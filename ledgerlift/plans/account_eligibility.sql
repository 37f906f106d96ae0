SELECT DISTINCT CT_Num,
       coalesce(starts_with(CT_Num, '411'), false) AS merge_eligible,
       coalesce(starts_with(CT_Num, '411') AND CT_Intitule IS NOT NULL, false) AS backfill_eligible
FROM accounts
