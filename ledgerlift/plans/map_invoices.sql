-- Every document header as a staged invoice.
SELECT DO_Piece AS sage_id,
       DO_Piece AS invoice_number,
       DO_Tiers AS customer_sage_id,
       coalesce(DO_Ref, '') AS reference,
       CASE WHEN DO_Type = 6 THEN 'credit_note' ELSE 'invoice' END AS type,
       DO_Date AS invoice_date,
       'XOF' AS currency,
       DO_TotalTTC AS total_amount,
       coalesce(DO_Ref, '') AS notes,
       coalesce(cbCreateur, 'SAGE') AS created_by
FROM doc_headers
