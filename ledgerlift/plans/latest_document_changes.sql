WITH ok AS (
    SELECT * FROM doc_header_changes
    WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411')
      AND DO_Piece IS NOT NULL AND DO_Tiers IS NOT NULL AND DO_Date IS NOT NULL AND DO_TotalTTC IS NOT NULL
      AND NOT (coalesce(length(DO_Piece) > 50, false) OR coalesce(length(DO_Tiers) > 50, false)
               OR length(coalesce(DO_Ref, '')) > 100 OR length(coalesce(cbCreateur, 'SAGE')) > 100)
), last AS (SELECT DO_Piece AS k, max(change_seq) AS s FROM ok GROUP BY DO_Piece)
SELECT DISTINCT change_seq, change_ts, change_op, DO_Piece, DO_Tiers, DO_Ref, DO_Type, DO_Date, DO_TotalTTC, cbCreateur
FROM ok JOIN last ON ok.DO_Piece = last.k AND ok.change_seq = last.s
