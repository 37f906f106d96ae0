WITH c AS (
    SELECT 'accounts' AS entity, change_seq, any_value(change_ts) AS ts, min(captured_at) AS cap, count(*) AS n
    FROM account_changes GROUP BY change_seq
    UNION ALL SELECT 'documents', change_seq, any_value(change_ts), min(captured_at), count(*)
    FROM doc_header_changes GROUP BY change_seq
    UNION ALL SELECT 'entries', change_seq, any_value(change_ts), min(captured_at), count(*)
    FROM entry_changes GROUP BY change_seq
), w AS (
    SELECT *, min(cap) OVER (PARTITION BY entity ORDER BY change_seq DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min
    FROM c
)
SELECT entity, count(*) AS changes, count(*) FILTER (WHERE n > 1) AS redelivered,
       count(*) FILTER (WHERE epoch_us(cap) - epoch_us(ts) > CAST(3600000000 AS BIGINT)) AS late,
       max((epoch_us(cap) - epoch_us(ts)) / 1e6) AS max_lag_seconds,
       count(*) FILTER (WHERE cap > later_min) AS out_of_order
FROM w GROUP BY entity
