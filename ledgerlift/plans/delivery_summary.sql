WITH r AS (
    SELECT entity,
           coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce((CASE WHEN json_valid(body) THEN json_extract(body, '$.success')::VARCHAR END) = 'true', false) AS ok,
           body
    FROM receiver_responses
)
SELECT entity, count(*) AS responses, count(*) FILTER (WHERE ok) AS succeeded,
       CAST(coalesce(sum(CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(body, '$.data.imported') AS BIGINT), 0)
                                   + coalesce(TRY_CAST(json_extract_string(body, '$.data.updated') AS BIGINT), 0) END), 0)
            AS BIGINT) AS processed
FROM r GROUP BY entity
