-- French number style: U+202F between digit groups, decimal comma, no trailing zeros.
WITH p AS (SELECT sum(total_amount) AS a FROM outbox_invoices WHERE synced = false OR synced IS NULL)
SELECT a AS pending_amount,
       CASE WHEN a IS NULL OR a = 0 THEN NULL ELSE
           (CASE WHEN a < 0 THEN '-' ELSE '' END)
           || replace(format('{:,}', CAST(floor(abs(a)) AS HUGEINT)), ',', chr(8239))
           || CASE WHEN abs(a) = floor(abs(a)) THEN ''
                   ELSE ',' || rtrim(lpad(CAST(CAST((abs(a) - floor(abs(a))) * 100 AS INTEGER) AS VARCHAR), 2, '0'), '0')
              END
           || ' XOF' END AS amount_text
FROM p
