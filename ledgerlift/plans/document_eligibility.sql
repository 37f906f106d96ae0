SELECT DISTINCT DO_Piece,
       coalesce(DO_Type = 7 AND starts_with(DO_Tiers, '411'), false) AS merge_eligible,
       coalesce(DO_Type = 7 AND starts_with(DO_Tiers, '411') AND DO_Date >= DATE '2020-01-01'
                AND DO_TotalTTC > 0, false) AS backfill_eligible
FROM doc_headers
