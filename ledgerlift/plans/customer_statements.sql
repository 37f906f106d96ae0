WITH document AS (
    SELECT DO_Piece, any_value(DO_Date) AS day FROM doc_headers
    WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411') AND DO_Date >= DATE '2020-01-01' AND DO_TotalTTC > 0 GROUP BY DO_Piece
), entry AS (
    SELECT DISTINCT ON (EC_No) * FROM ledger_entries
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
), movement AS (
    SELECT CT_Num, day, EC_Montant AS invoiced, 0 AS settled FROM entry JOIN document ON EC_Piece = DO_Piece
    UNION ALL
    SELECT CT_Num, CASE WHEN EC_DateRegle > DATE '1900-01-01' THEN EC_DateRegle ELSE EC_Echeance END, 0, EC_MontantRegle
    FROM entry JOIN document ON EC_Piece = DO_Piece WHERE EC_MontantRegle <> 0
), months AS (
    SELECT CT_Num, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(invoiced) AS DECIMAL(25, 2)) AS invoiced,
           CAST(sum(settled) AS DECIMAL(25, 2)) AS settled
    FROM movement GROUP BY ALL
), balances AS (
    SELECT *, sum(invoiced - settled) OVER (PARTITION BY CT_Num ORDER BY month) AS closing FROM months
)
SELECT CT_Num AS customer_sage_id, month, CAST(closing - invoiced + settled AS DECIMAL(25, 2)) AS opening, invoiced, settled,
       CAST(closing AS DECIMAL(25, 2)) AS closing
FROM balances
