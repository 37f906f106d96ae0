"""Property tests against brute-force Python versions, on small made-up inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import data_dir
from ledgerlift.functions.columns import french_amount, xof
from ledgerlift.operators.changes import with_previous
from ledgerlift.operators.keys import assign_ids
from ledgerlift.plans import reports

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

histories = st.lists(st.tuples(st.sampled_from(["hot", "a", "b", "c"]), st.integers(-10**12, 10**12),
                               st.one_of(st.none(), st.text(max_size=3))),
                     min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]))


def brute_previous(rows):
    frame = pd.DataFrame(rows, columns=["k", "seq", "v"]).sort_values(["k", "seq"])
    frame["prev_seq"] = frame.groupby("k")["seq"].shift(1)
    frame["prev_v"] = frame.groupby("k")["v"].shift(1)
    return {(r.k, r.seq): (None if pd.isna(r.prev_seq) else (int(r.prev_seq), r.prev_v))
            for r in frame.itertuples()}


@SETTINGS
@given(rows=histories, ranges=st.sampled_from([1, 2, 7, 64]))
def test_previous_row_matches_brute_force(spark, rows, ranges):
    # A hot key dominates half the rows, as a large account does in the feeds.
    rows = rows + [("hot", 10**13 + i, str(i)) for i in range(len(rows))]
    df = spark.createDataFrame(rows, "k string, seq bigint, v string")
    got = {(r.k, r._now.seq): (None if r._prev is None else (r._prev.seq, r._prev.v))
           for r in with_previous(df, "k", "seq", ["v"], ranges=ranges).collect()}
    assert got == brute_previous(rows)


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=4), st.integers(0, 3)), max_size=40),
       st.integers(0, 10**6), st.sampled_from([1, 3, 16]))
def test_ids_distinct_and_above_start(spark, rows, start, buckets):
    df = spark.createDataFrame(rows, "name string, n int")
    high = spark.createDataFrame([(start,)], "high bigint")
    ids = [r.id for r in assign_ids(df, high, buckets).collect()]
    assert sorted(ids) == list(range(start + 1, start + 1 + len(rows)))


def python_french(amount: Decimal) -> str:
    sign = "-" if amount < 0 else ""
    whole, frac = divmod(abs(amount), 1)
    text = f"{int(whole):,}".replace(",", " ")
    digits = f"{frac:.2f}"[2:].rstrip("0")
    return sign + text + ("," + digits if digits else "")


money = st.decimals(min_value=Decimal("-9999999999999.99"), max_value=Decimal("9999999999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(money, min_size=1, max_size=20))
def test_number_formats_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(15,2)")
    rows = df.select("x", french_amount(F.col("x")).alias("fr"), xof(F.col("x")).alias("xof")).collect()
    for r in rows:
        assert r.fr == python_french(r.x)
        rounded = r.x.quantize(Decimal("1"), rounding=ROUND_HALF_UP)
        assert r.xof == f"{int(rounded):,} XOF"


def test_total_is_synced_plus_pending(spark):
    for scale in ("sf0.01", "odd"):
        row = reports.sync_stats(spark, data_dir(scale)).first()
        for prefix in ("customers", "invoices", "due_dates"):
            assert row[f"{prefix}_total"] == row[f"{prefix}_synced"] + row[f"{prefix}_pending"]


def test_exploded_nesting_returns_the_pending_due_dates(spark):
    from ledgerlift.plans import delivery
    from ledgerlift.sources.tables import Tables

    root = data_dir("sf0.01")
    t = Tables(spark, root)
    nested = delivery.nest_due_dates(spark, root)
    exploded = nested.select("sage_id", F.explode("due_dates").alias("d")).select(
        "sage_id", F.col("d.due_date").alias("due_date"), F.col("d.amount").alias("amount"))
    keys = t.outbox_invoices.select("sage_id").distinct()
    direct = (t.outbox_due_dates.where(F.col("synced").isNull() | ~F.col("synced"))
              .join(keys, F.col("invoice_sage_id") == F.col("sage_id"), "left_semi")
              .select(F.col("invoice_sage_id").alias("sage_id"),
                      F.date_format("due_date", "yyyy-MM-dd").alias("due_date"), "amount"))
    assert exploded.exceptAll(direct).count() == 0 and direct.exceptAll(exploded).count() == 0


def test_ids_for_a_row_repeated_beyond_a_chunk(spark):
    # One made-up row repeated 2,500 times (a hot group of copies) next to a few distinct rows.
    rows = [("copy", 1)] * 2500 + [(f"r{i}", i) for i in range(7)]
    df = spark.createDataFrame(rows, "name string, n int")
    high = spark.createDataFrame([(40,)], "high bigint")
    out = assign_ids(df, high, buckets=4, chunk=300)
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(41, 41 + len(rows)))
    assert out.where("name = 'copy'").count() == 2500
