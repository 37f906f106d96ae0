-- Effect of merging each feed's last applicable change per key into its outbox table.
WITH ca AS (
    SELECT *, NOT (coalesce(length(CT_Num) > 50, false) OR coalesce(length(CT_Intitule) > 255, false)
                   OR coalesce(length(CT_Contact) > 255, false) OR coalesce(length(CT_EMail) > 255, false)
                   OR coalesce(length(CT_Telephone) > 50, false)) AS fits
    FROM account_changes WHERE starts_with(CT_Num, '411')
), cd AS (
    SELECT *, (DO_Date IS NOT NULL AND DO_TotalTTC IS NOT NULL
               AND NOT (coalesce(length(DO_Piece) > 50, false) OR coalesce(length(DO_Tiers) > 50, false)
                        OR length(coalesce(DO_Ref, '')) > 100 OR length(coalesce(cbCreateur, 'SAGE')) > 100)) AS fits
    FROM doc_header_changes WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411')
), ce AS (
    SELECT *, (EC_Piece IS NOT NULL
               AND NOT (coalesce(length(CT_Num) > 50, false) OR coalesce(length(EC_Reference) > 100, false))) AS fits
    FROM entry_changes
    WHERE N_Reglement = 1 AND starts_with(CT_Num, '411') AND EC_Echeance > DATE '2020-01-01' AND EC_Montant > 0
), ka AS (SELECT DISTINCT CT_Num AS k FROM ca WHERE fits),
   kd AS (SELECT DISTINCT DO_Piece AS k FROM cd WHERE fits),
   ke AS (SELECT DISTINCT EC_No AS k FROM ce WHERE fits)
SELECT 'customers' AS entity,
       (SELECT count(DISTINCT change_seq) FROM account_changes) AS changes_read,
       (SELECT count(*) FROM ka) AS changes_applied,
       (SELECT count(*) FROM outbox_customers WHERE sage_id IN (SELECT k FROM ka)) AS rows_updated,
       (SELECT count(*) FROM ka WHERE k NOT IN (SELECT sage_id FROM outbox_customers)) AS rows_inserted,
       (SELECT count(DISTINCT change_seq) FROM ca WHERE NOT fits) AS quarantined
UNION ALL
SELECT 'invoices',
       (SELECT count(DISTINCT change_seq) FROM doc_header_changes),
       (SELECT count(*) FROM kd),
       (SELECT count(*) FROM outbox_invoices WHERE sage_id IN (SELECT k FROM kd)),
       (SELECT count(*) FROM kd WHERE k NOT IN (SELECT sage_id FROM outbox_invoices)),
       (SELECT count(DISTINCT change_seq) FROM cd WHERE NOT fits)
UNION ALL
SELECT 'due_dates',
       (SELECT count(DISTINCT change_seq) FROM entry_changes),
       (SELECT count(*) FROM ke),
       (SELECT count(*) FROM outbox_due_dates WHERE sage_ecriture_id IN (SELECT k FROM ke)),
       (SELECT count(*) FROM ke WHERE k NOT IN (SELECT sage_ecriture_id FROM outbox_due_dates)),
       (SELECT count(DISTINCT change_seq) FROM ce WHERE NOT fits)
