-- The five newest reconciled invoices, amounts as rounded integers with ',' grouping.
WITH r AS (
    SELECT i.sage_id, i.customer_sage_id, i.invoice_date, i.total_amount,
           count(d.id) AS n, sum(d.amount) AS s
    FROM outbox_invoices i
    LEFT JOIN outbox_due_dates d ON d.invoice_sage_id = i.sage_id
    GROUP BY i.sage_id, i.customer_sage_id, i.invoice_date, i.total_amount
    ORDER BY i.invoice_date DESC, i.sage_id, i.customer_sage_id, i.total_amount
    LIMIT 5
)
SELECT 'FACTURES AVEC ÉCHÉANCES' AS label,
       sage_id AS facture,
       customer_sage_id AS client,
       strftime(invoice_date, '%d/%m/%Y') AS date_facture,
       format('{:,}', CAST(round(total_amount, 0) AS HUGEINT)) || ' XOF' AS montant_facture,
       n AS nb_echeances,
       CASE WHEN s IS NOT NULL THEN format('{:,}', CAST(round(s, 0) AS HUGEINT)) || ' XOF' END AS total_echeances,
       CASE WHEN s IS NULL THEN NULL
            WHEN abs(total_amount - s) < 1 THEN '✅ OK'
            ELSE '⚠️ DIFFÉRENCE: ' || format('{:,}', CAST(round(total_amount - s, 0) AS HUGEINT)) END AS validation
FROM r
