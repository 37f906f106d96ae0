WITH c AS (SELECT DISTINCT EC_No, change_seq, EC_Piece FROM entry_changes),
     p AS (
    SELECT *, lag(EC_Piece) OVER (PARTITION BY EC_No ORDER BY change_seq) AS prev_piece,
           row_number() OVER (PARTITION BY EC_No ORDER BY change_seq) AS rn
    FROM c
), o AS (SELECT DISTINCT EC_No, EC_Piece FROM ledger_entries)
SELECT p.EC_No, p.change_seq,
       CASE WHEN p.rn = 1 THEN o.EC_Piece ELSE p.prev_piece END AS from_piece,
       p.EC_Piece AS to_piece
FROM p LEFT JOIN o ON p.rn = 1 AND o.EC_No = p.EC_No
WHERE (p.rn > 1 AND p.EC_Piece IS DISTINCT FROM p.prev_piece)
   OR (p.rn = 1 AND o.EC_No IS NOT NULL AND p.EC_Piece IS DISTINCT FROM o.EC_Piece)
