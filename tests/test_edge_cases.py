"""Hand-built rows for the mapping, eligibility, totals and formatting rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlift.operators import acks, eligibility, maintain, mapping, payloads, reports
from ledgerlift.schemas import (ACCOUNTS, DOC_HEADERS, LEDGER_ENTRIES, OUTBOX_CUSTOMERS, OUTBOX_DUE_DATES,
                                OUTBOX_INVOICES, RECEIVER_RESPONSES)

D = Decimal


def account(num, name="Name", **kw):
    row = dict.fromkeys(ACCOUNTS.fieldNames())
    row.update(CT_Num=num, CT_Intitule=name, **kw)
    return row


def test_customer_mapping_defaults(spark):
    rows = [account("4110001"), account("4110002", CT_Qualite="FIDELE", N_CatTarif=2, CT_Sommeil=1,
                                        CT_Adresse="Rue 1"),
            account("4110003", CT_Qualite="fidele"), account("4110004", CT_Qualite="FIDELE "),
            account("4110005", CT_Qualite="PROSPECT", CT_Complement="Bat B")]
    out = {r.sage_id: r for r in mapping.map_customers(spark.createDataFrame(rows, ACCOUNTS)).collect()}
    assert out["4110001"].address == " "
    assert (out["4110001"].risk_level, out["4110001"].payment_delay, out["4110001"].is_active) == ("high", 30, True)
    assert (out["4110002"].risk_level, out["4110002"].payment_delay, out["4110002"].is_active) == ("low", 2, False)
    assert out["4110002"].address == "Rue 1 "
    assert out["4110003"].risk_level == "high" and out["4110004"].risk_level == "high"
    assert out["4110005"].risk_level == "medium" and out["4110005"].address == " Bat B"
    assert {r.currency for r in out.values()} == {"XOF"} and {r.max_days_overdue for r in out.values()} == {30}


def test_account_paths(spark):
    rows = [account("4110001", None), account(" 4110002"), account("4010003"), account("411X", "")]
    flags = {r.CT_Num: (r.merge_eligible, r.backfill_eligible)
             for r in eligibility.account_eligibility(spark.createDataFrame(rows, ACCOUNTS)).collect()}
    assert flags == {"4110001": (True, False), " 4110002": (False, False), "4010003": (False, False),
                     "411X": (True, True)}


def doc(piece, tiers="4110001", typ=7, date=dt.date(2024, 1, 1), total=D("10.00"), **kw):
    row = dict.fromkeys(DOC_HEADERS.fieldNames())
    row.update(DO_Piece=piece, DO_Tiers=tiers, DO_Type=typ, DO_Date=date, DO_TotalTTC=total, **kw)
    return row


def test_document_paths(spark):
    rows = [doc("A", date=dt.date(2019, 12, 31)), doc("B", total=D("0.00")), doc("C", date=dt.date(2020, 1, 1)),
            doc("D", typ=6), doc("E", typ=None), doc("F", tiers=None), doc("G", date=None)]
    flags = {r.DO_Piece: (r.merge_eligible, r.backfill_eligible)
             for r in eligibility.document_eligibility(spark.createDataFrame(rows, DOC_HEADERS)).collect()}
    assert flags == {"A": (True, False), "B": (True, False), "C": (True, True), "D": (False, False),
                     "E": (False, False), "F": (False, False), "G": (True, False)}
    mapped = {r.sage_id: r for r in mapping.map_invoices(spark.createDataFrame(rows, DOC_HEADERS)).collect()}
    assert mapped["D"].type == "credit_note" and mapped["E"].type == "invoice"
    assert (mapped["A"].reference, mapped["A"].notes, mapped["A"].created_by) == ("", "", "SAGE")


def entry(no, piece="FA1", due=dt.date(2024, 2, 1), amount=D("5.00"), settled=None, **kw):
    row = dict.fromkeys(LEDGER_ENTRIES.fieldNames())
    row.update(EC_No=no, EC_Piece=piece, CT_Num="4110001", EC_Echeance=due, EC_Montant=amount, N_Reglement=1,
               EC_DateRegle=settled)
    row.update(kw)
    return row


def test_entry_rules(spark):
    rows = [entry(1, due=dt.date(2020, 1, 1)), entry(2, due=dt.date(2020, 1, 2)), entry(3, amount=D("0.00")),
            entry(4, settled=dt.date(1900, 1, 1)), entry(5, settled=dt.date(1899, 5, 5)),
            entry(6, settled=dt.date(2024, 3, 1)), entry(7, piece="P" * 60), entry(8, N_Reglement=2)]
    df = spark.createDataFrame(rows, LEDGER_ENTRIES)
    flags = {r.EC_No: r.eligible for r in eligibility.entry_eligibility(df).collect()}
    assert flags == {1: False, 2: True, 3: False, 4: True, 5: True, 6: True, 7: True, 8: False}
    mapped = {r.sage_ecriture_id: r for r in mapping.map_due_dates(df).collect()}
    assert mapped[4].date_regle is None and mapped[5].date_regle is None
    assert mapped[6].date_regle == dt.date(2024, 3, 1)
    assert len(mapped[7].invoice_sage_id) == 50
    assert (mapped[2].status_regle, mapped[2].montant_regle) == (0, D("0.00"))


def test_identical_entries_stage_once_identical_accounts_twice(spark):
    entries = spark.createDataFrame([entry(1), entry(1)], LEDGER_ENTRIES)
    assert maintain.distinct_due_dates(entries).count() == 1
    accounts = spark.createDataFrame([account("4110009"), account("4110009")], ACCOUNTS)
    empty = spark.createDataFrame([], OUTBOX_CUSTOMERS)
    added = maintain.backfill_customers(accounts, empty)
    assert added.count() == 2 and added.select("id").distinct().count() == 2


def staged(schema, **kw):
    row = dict.fromkeys(schema.fieldNames())
    row.update(kw)
    return row


def test_totals_tolerances(spark):
    invoices = spark.createDataFrame(
        [staged(OUTBOX_INVOICES, id=i, sage_id=f"I{i}", invoice_number=f"I{i}", customer_sage_id="4110001",
                invoice_date=dt.date(2024, 1, i), total_amount=D("100.00") + gap, synced=False)
         for i, gap in ((1, D("0.01")), (2, D("0.50")), (3, D("1.00")))] +
        [staged(OUTBOX_INVOICES, id=4, sage_id="I4", invoice_number="I4", customer_sage_id="4110001",
                invoice_date=dt.date(2024, 1, 4), total_amount=D("100.00"), synced=None)],
        OUTBOX_INVOICES)
    due = spark.createDataFrame(
        [staged(OUTBOX_DUE_DATES, id=10 + i, invoice_sage_id=f"I{i}", customer_sage_id="4110001",
                sage_ecriture_id=10 + i, due_date=dt.date(2024, 2, 1), amount=D("100.00"), synced=False)
         for i in (1, 2, 3)] +
        [staged(OUTBOX_DUE_DATES, id=20, invoice_sage_id="I4", customer_sage_id="4110001", sage_ecriture_id=20,
                due_date=dt.date(2024, 2, 1), amount=D("60.00"), synced=True),
         staged(OUTBOX_DUE_DATES, id=21, invoice_sage_id="I4", customer_sage_id="4110001", sage_ecriture_id=21,
                due_date=dt.date(2024, 3, 1), amount=D("40.00"), synced=False)],
        OUTBOX_DUE_DATES)
    batch = payloads.next_invoice_batch(invoices, due, None)
    flagged = {r.sage_id: r.flagged for r in payloads.check_totals(batch).collect()}
    assert flagged == {"I1": False, "I2": True, "I3": True, "I4": True}
    nested = {r.sage_id: r.due_dates for r in batch.collect()}
    assert [(d.due_date, d.amount) for d in nested["I4"]] == [("2024-03-01", D("40.00"))]
    status = {r.sage_id: r.status for r in reports.reconcile(invoices, due).collect()}
    assert status == {"I1": "OK", "I2": "OK", "I3": "DIFFERENCE", "I4": "OK"}


def test_invoice_without_due_dates_reconciles_to_null(spark):
    invoices = spark.createDataFrame([staged(OUTBOX_INVOICES, id=1, sage_id="X", invoice_number="X",
                                             customer_sage_id="4110001", invoice_date=dt.date(2024, 1, 1),
                                             total_amount=D("5.00"))], OUTBOX_INVOICES)
    due = spark.createDataFrame([], OUTBOX_DUE_DATES)
    row = reports.reconcile(invoices, due).first()
    assert (row.due_date_count, row.due_date_total, row.gap, row.status) == (0, None, None, None)
    assert reports.pending_amount_text(invoices).first().amount_text == "5 XOF"
    stats = reports.sync_stats(spark.createDataFrame([], OUTBOX_CUSTOMERS), invoices.where("false"), due)
    assert stats.first().pending_amount is None


def test_french_amount_format(spark):
    invoices = spark.createDataFrame(
        [staged(OUTBOX_INVOICES, id=1, sage_id="A", invoice_number="A", customer_sage_id="4110001",
                invoice_date=dt.date(2024, 1, 1), total_amount=D("1234567.50"))], OUTBOX_INVOICES)
    assert reports.pending_amount_text(invoices).first().amount_text == "1 234 567,5 XOF"


def test_xof_rounding_half_away_from_zero(spark):
    from ledgerlift.functions.columns import xof

    df = spark.createDataFrame([(D("2.50"),), (D("-2.50"),), (D("1234.49"),)], "x decimal(15,2)")
    assert [r[0] for r in df.select(xof(F.col("x"))).collect()] == ["3 XOF", "-3 XOF", "1,234 XOF"]


def response(rid, entity, status, body):
    return {"response_id": rid, "entity": entity, "endpoint": f"/sync/{entity}",
            "sent_at": dt.datetime(2024, 1, 1, 0, 0, rid), "http_status": status, "body": body}


def test_only_counted_responses_acknowledge(spark):
    ok = '{"success":true,"data":{"imported":1,"updated":0,"processed":[{"sage_id":"A","status":"created"},' \
         '{"sage_id":"B","status":"Created"},{"sage_id":"C","status":"partially_updated"},{"status":"updated"}]}}'
    rows = [response(1, "customers", 200, ok), response(2, "invoices", 200, ok.replace('"A"', '"I"')),
            response(3, "customers", 200, '{"success":false,"data":{"processed":[{"sage_id":"Z","status":"created"}]}}'),
            response(4, "customers", 500, ok.replace('"A"', '"Y"')), response(5, "customers", None, None),
            response(6, "customers", 200, ok[:40]), response(7, "customers", 200, "<html></html>")]
    df = spark.createDataFrame(rows, RECEIVER_RESPONSES)
    keys = {(r.entity, r.sage_id) for r in acks.accepted_keys(acks.parse_acks(df)).collect()}
    assert keys == {("customers", "A"), ("invoices", "I"), ("invoices", "C")}
    outcomes = {(r.entity, r.outcome): r.responses for r in acks.response_outcomes(df).collect()}
    assert outcomes == {("customers", "ok"): 1, ("invoices", "ok"): 1, ("customers", "rejected"): 1,
                        ("customers", "http_error"): 1, ("customers", "timeout"): 1,
                        ("customers", "unparseable"): 2}
    summary = {r.entity: (r.responses, r.succeeded, r.processed) for r in acks.delivery_summary(df).collect()}
    assert summary == {"customers": (6, 1, 1), "invoices": (1, 1, 1)}


def test_key_with_quote_is_data(spark):
    customers = spark.createDataFrame([staged(OUTBOX_CUSTOMERS, id=1, sage_id="411O'HARA", synced=False)],
                                      OUTBOX_CUSTOMERS)
    keys = spark.createDataFrame([("411O'HARA",)], "sage_id string")
    row = maintain.mark_customers_synced(customers, keys, F.lit(dt.datetime(2024, 1, 1))).first()
    assert row.synced is True and row.sync_date == dt.datetime(2024, 1, 1)


def test_keys_can_follow_a_case_insensitive_collation(spark):
    customers = spark.createDataFrame([staged(OUTBOX_CUSTOMERS, id=1, sage_id="411ABC", synced=False)],
                                      OUTBOX_CUSTOMERS)
    keys = spark.createDataFrame([("411abc ",)], "sage_id string")
    exact = maintain.mark_customers_synced(customers, keys, F.lit(dt.datetime(2024, 1, 1))).first()
    folded = maintain.mark_synced(customers, keys, "sage_id", F.lit(dt.datetime(2024, 1, 1)),
                                  collation="UTF8_LCASE_RTRIM").first()
    assert exact.synced is False and folded.synced is True
    accounts = spark.createDataFrame([account("411abc ")], ACCOUNTS)
    assert maintain.new_rows(mapping.map_customers(accounts), customers, "sage_id").count() == 1
    assert maintain.new_rows(mapping.map_customers(accounts), customers, "sage_id",
                             collation="UTF8_LCASE_RTRIM").count() == 0


def change(seq, **kw):
    from ledgerlift.schemas import ENTRY_CHANGES

    row = dict.fromkeys(ENTRY_CHANGES.fieldNames())
    row.update(change_seq=seq, change_ts=dt.datetime(2025, 1, 1, 0, 0, seq), captured_at=dt.datetime(2025, 1, 2),
               change_op="U", EC_No=1, EC_Piece="FA1", CT_Num="4110001", EC_Echeance=dt.date(2024, 2, 1),
               EC_Montant=D("5.00"), N_Reglement=1)
    row.update(kw)
    return row


def test_entry_updated_to_zero_keeps_the_staged_amount(spark):
    from ledgerlift.operators.changes import latest_mapped_changes
    from ledgerlift.schemas import DUE_DATES, ENTRY_CHANGES

    staged_rows = spark.createDataFrame(
        [staged(OUTBOX_DUE_DATES, id=3, invoice_sage_id="FA1", customer_sage_id="4110001", sage_ecriture_id=1,
                due_date=dt.date(2024, 2, 1), amount=D("5.00"), synced=True)], OUTBOX_DUE_DATES)
    feed = spark.createDataFrame([change(1, EC_Montant=D("7.00")), change(2, EC_Montant=D("0.00"))], ENTRY_CHANGES)
    out = maintain.upsert_table(staged_rows, latest_mapped_changes(feed, DUE_DATES), DUE_DATES).first()
    assert (out.id, out.amount, out.synced) == (3, D("7.00"), False)


def test_account_without_name_is_merged_but_not_backfilled(spark):
    from ledgerlift.operators.changes import latest_changes
    from ledgerlift.schemas import ACCOUNT_CHANGES, CUSTOMERS

    row = dict.fromkeys(ACCOUNT_CHANGES.fieldNames())
    row.update(change_seq=1, change_ts=dt.datetime(2025, 1, 1), captured_at=dt.datetime(2025, 1, 1), change_op="I",
               CT_Num="4110042", CT_Intitule=None)
    feed = spark.createDataFrame([row], ACCOUNT_CHANGES)
    assert latest_changes(feed, CUSTOMERS).count() == 1
    accounts = spark.createDataFrame([account("4110042", None)], ACCOUNTS)
    assert maintain.customer_candidates(accounts).count() == 0
