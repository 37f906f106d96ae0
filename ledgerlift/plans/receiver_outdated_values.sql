WITH counted AS (
    -- Responses whose acknowledgements count: HTTP 2xx, valid JSON, success is the literal true.
    SELECT response_id, entity, sent_at, body FROM receiver_responses
    WHERE http_status BETWEEN 200 AND 299
      AND (CASE WHEN json_valid(body) THEN json_extract(body, '$.success')::VARCHAR END) = 'true'
), acks AS (
    SELECT response_id, entity, sent_at,
           json_extract_string(body, '$.data.processed[' || i || '].sage_id') AS sage_id,
           json_extract_string(body, '$.data.processed[' || i || '].status') AS status
    FROM counted, range(0, CAST(coalesce(json_array_length(body, '$.data.processed'), 0) AS BIGINT)) t(i)
), answers AS (
    SELECT response_id, entity, sage_id, max(sent_at) AS sent_at,
           bool_or(coalesce(CASE entity WHEN 'customers' THEN status IN ('created', 'updated')
                                        WHEN 'invoices' THEN status IN ('created', 'updated', 'partially_updated')
                            END, false)) AS ok
    FROM acks WHERE sage_id IS NOT NULL GROUP BY ALL
), accepted AS (
    SELECT entity, sage_id, max(sent_at) AS last_accepted FROM answers WHERE ok GROUP BY entity, sage_id
), account_ok AS (
    SELECT DISTINCT ON (change_seq) * FROM account_changes
    WHERE starts_with(CT_Num, '411')
      AND NOT (coalesce(length(CT_Num) > 50, false) OR coalesce(length(CT_Intitule) > 255, false)
               OR coalesce(length(CT_Contact) > 255, false) OR coalesce(length(CT_EMail) > 255, false)
               OR coalesce(length(CT_Telephone) > 50, false))
    ORDER BY change_seq, captured_at
), document_ok AS (
    SELECT DISTINCT ON (change_seq) * FROM doc_header_changes
    WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411') AND DO_Date IS NOT NULL AND DO_TotalTTC IS NOT NULL
      AND length(DO_Piece) <= 50 AND length(DO_Tiers) <= 50
      AND length(coalesce(DO_Ref, '')) <= 100 AND length(coalesce(cbCreateur, 'SAGE')) <= 100
    ORDER BY change_seq, captured_at
), customers_version AS (
    SELECT CT_Num AS sage_id, change_seq, captured_at, [CT_Intitule,
           CT_Contact,
           CT_EMail,
           CT_Telephone,
           coalesce(CT_Adresse, '') || ' ' || coalesce(CT_Complement, ''),
           CAST(coalesce(N_CatTarif, 30) AS VARCHAR),
           CAST(CT_Encours AS VARCHAR),
           CASE CT_Qualite WHEN 'FIDELE' THEN 'low' WHEN 'PROSPECT' THEN 'medium' ELSE 'high' END,
           CT_Commentaire,
           CAST(coalesce(CT_Sommeil, 0) = 0 AS VARCHAR)] AS v FROM account_ok
    UNION ALL
    SELECT CT_Num, -1, TIMESTAMP '0001-01-01', [CT_Intitule,
           CT_Contact,
           CT_EMail,
           CT_Telephone,
           coalesce(CT_Adresse, '') || ' ' || coalesce(CT_Complement, ''),
           CAST(coalesce(N_CatTarif, 30) AS VARCHAR),
           CAST(CT_Encours AS VARCHAR),
           CASE CT_Qualite WHEN 'FIDELE' THEN 'low' WHEN 'PROSPECT' THEN 'medium' ELSE 'high' END,
           CT_Commentaire,
           CAST(coalesce(CT_Sommeil, 0) = 0 AS VARCHAR)] FROM (SELECT DISTINCT ON (CT_Num) * FROM accounts)
    WHERE starts_with(CT_Num, '411') AND CT_Intitule IS NOT NULL
), customers_pair AS (
    SELECT sage_id, last_accepted, arg_max(v, change_seq) FILTER (captured_at <= last_accepted) AS held, arg_max(v, change_seq) AS now,
           ['company_name', 'contact_name', 'email', 'phone', 'address', 'payment_delay', 'credit_limit', 'risk_level', 'notes', 'is_active'] AS names
    FROM customers_version JOIN accepted USING (sage_id) WHERE entity = 'customers' GROUP BY ALL HAVING max(change_seq) >= 0
), invoices_version AS (
    SELECT DO_Piece AS sage_id, change_seq, captured_at, [DO_Tiers,
           coalesce(DO_Ref, ''),
           CAST(DO_Date AS VARCHAR),
           CAST(DO_TotalTTC AS VARCHAR),
           coalesce(DO_Ref, ''),
           coalesce(cbCreateur, 'SAGE')] AS v FROM document_ok
    UNION ALL
    SELECT DO_Piece, -1, TIMESTAMP '0001-01-01', [DO_Tiers,
           coalesce(DO_Ref, ''),
           CAST(DO_Date AS VARCHAR),
           CAST(DO_TotalTTC AS VARCHAR),
           coalesce(DO_Ref, ''),
           coalesce(cbCreateur, 'SAGE')] FROM (SELECT DISTINCT ON (DO_Piece) * FROM doc_headers)
    WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411') AND DO_Date >= DATE '2020-01-01' AND DO_TotalTTC > 0
), invoices_pair AS (
    SELECT sage_id, last_accepted, arg_max(v, change_seq) FILTER (captured_at <= last_accepted) AS held, arg_max(v, change_seq) AS now,
           ['customer_sage_id', 'reference', 'invoice_date', 'total_amount', 'notes', 'created_by'] AS names
    FROM invoices_version JOIN accepted USING (sage_id) WHERE entity = 'invoices' GROUP BY ALL HAVING max(change_seq) >= 0
)
SELECT entity, sage_id, names[i] AS column_name, last_accepted, held[i] AS held_value, now[i] AS current_value
FROM (SELECT 'customers' AS entity, * FROM customers_pair UNION ALL SELECT 'invoices', * FROM invoices_pair), range(1, 20) t(i)
WHERE i <= len(names) AND held IS NOT NULL AND held[i] IS DISTINCT FROM now[i]
