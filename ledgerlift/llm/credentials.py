"""Credentials in texts, found with DataFrame functions alone.

Some patterns are telling by themselves (strong parts). Others, such as a bare 40-character key or
an address, are common in harmless text (weak parts) and count only near a part that completes
them: a key next to an access identifier, an address next to a credential.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
STRONG = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
WEAK = {"key": r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+])", "endpoint": r"https?://[^\s\"'<>]+"}
# The strong parts that complete a weak one, and how many characters may lie between them.
COMPLETED_BY = {"key": ("access",), "endpoint": ("assign", "access")}
SCOPE = 400
KINDS = [*STRONG, *WEAK]
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"
BLOCK = 200
CHUNK = 4096


def _no_spans() -> Column:
    return F.coalesce(F.lit(None).cast(SPAN), F.array().cast(SPAN))


def _walk(parts: Column, add: Callable[[Column, Column], Column], finish: Callable[[Column, Column], Column]) -> Column:
    """Goes through ``parts`` in order, with ``add`` giving the place reached (``at``) and the ``spans`` so far.

    Adding to an array copies it, so spans gather in blocks and the blocks in a list.
    """
    def add_block(blocks: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(blocks, -1)["at"].alias("at"), _no_spans().alias("spans"))
        return F.concat(blocks, F.array(F.aggregate(block, begin, add)))

    def cut(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(parts, first, BLOCK))

    # The outer array of one element has the parts worked out once, not once a block.
    blocks = F.flatten(F.transform(F.array(parts), cut))
    begin = F.array(F.struct(F.lit(0).alias("at"), _no_spans().alias("spans")))
    return F.aggregate(blocks, begin, add_block, lambda done: finish(F.element_at(done, -1)["at"], F.flatten(done["spans"])))


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Where ``pattern`` matches, in code points: the matches fill the gaps between split parts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("match"),
        (F.length(F.regexp_extract(match, pattern, 2)) >= ASSIGNED_LENGTH if kind == "assign" else F.lit(True)).alias("long_enough")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        (start + part["match"]).alias("end"))
        return F.struct((start + part["match"]).alias("at"), F.when(
            part["long_enough"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    spans = _walk(F.filter(lengths, lambda part: part["match"].isNotNull()), add, lambda at, spans: spans)
    return F.when(text.rlike(pattern), spans).otherwise(_no_spans())


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with the spans of its ``strong`` and ``weak`` parts."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        "strong": F.concat(*(_spans(text, k, p) for k, p in STRONG.items())),
        "weak": F.concat(*(_spans(text, k, p) for k, p in WEAK.items()))})


def link_parts(scanned: DataFrame) -> DataFrame:
    """Spans of the weak parts that a strong part completes, per ``row`` of ``scanned``.

    An interval join: texts are cut into cells as wide as the scope, each strong part covers
    its own cells and the ones beside them, and a weak part looks into every cell from its start to its end.
    """
    strong = scanned.select("row", F.explode("strong").alias("by")).select(
        "row", "by", F.explode(F.sequence(F.floor(F.col("by.start") / SCOPE) - 1, F.floor(F.col("by.end") / SCOPE) + 1)).alias("cell"))
    weak = scanned.select("row", F.explode("weak").alias("part")).select(
        "row", "part", F.explode(F.sequence(F.floor(F.col("part.start") / SCOPE), F.floor(F.col("part.end") / SCOPE))).alias("cell"))
    fits = F.lit(False)
    for kind, partners in COMPLETED_BY.items():
        fits = fits | ((F.col("part.kind") == kind) & F.col("by.kind").isin(*partners))
    near = (F.col("part.start") - F.col("by.end") <= SCOPE) & (F.col("by.start") - F.col("part.end") <= SCOPE)
    apart = (F.col("part.end") <= F.col("by.start")) | (F.col("by.end") <= F.col("part.start"))
    return (weak.join(strong.withColumnsRenamed({"row": "strong_row", "cell": "strong_cell"}),
                      (F.col("row") == F.col("strong_row")) & (F.col("cell") == F.col("strong_cell")) & fits & near & apart, "left_semi")
            .groupBy("row").agg(F.collect_set("part").alias("linked")))


def find_credentials(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """``docs`` (without its text unless asked for) with ``base`` and ``spans``, sorted by place.

    ``base`` holds the strong parts and ``spans`` also the weak ones that are completed. A null text
    counts as empty. Columns of ``docs`` named like those added here are replaced.
    """
    docs = docs.drop("strong", "weak", "row", "linked", "base", "spans").withColumn("row", F.monotonically_increasing_id())
    scanned = scan(docs)
    scanned = stored(scanned if keep_text else scanned.drop("text"), "credential-parts")
    # Few texts hold parts of both sorts; only those take part in the join.
    both = (F.size("strong") > 0) & (F.size("weak") > 0)
    linked = scanned.where(both).join(link_parts(scanned.where(both).select("row", "strong", "weak")), "row", "left")
    return (linked.unionByName(scanned.where(~both).withColumn("linked", F.lit(None).cast(SPAN)))
            .withColumns({"base": F.array_sort("strong"),
                          "spans": F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(SPAN))))})
            .drop("strong", "weak", "linked", "row"))


def span_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with the kinds of ``spans`` in place of what they cover.

    Finding a place in a text means reading up to it, so the text is first cut into chunks of a known
    length and each part that stays is taken from its own chunks.
    """
    def add(done: Column, span: Column) -> Column:
        # What stays before a credential, with that credential's kind.
        before = F.struct(done["at"].alias("start"), span["rank"].alias("rank"), span["kind"].alias("kind"), span["start"].alias("end"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] >= done["at"], F.concat(done["spans"], F.array(before))).otherwise(done["spans"]).alias("spans"))

    def join(known: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            chunks = F.slice(known["chunks"], first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
            return F.substring(F.array_join(chunks, ""), start - first * CHUNK + 1, end - start)

        kept = F.transform(known["kept"]["spans"], lambda s: F.concat(between(s["start"], s["end"]), F.lit("["), s["kind"], F.lit("]")))
        return F.concat(F.array_join(kept, ""), between(known["kept"]["at"], known["length"]))

    kept = _walk(spans, add, lambda at, spans: F.struct(at.alias("at"), spans.alias("spans")))
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    known = F.struct(chunks.alias("chunks"), kept.alias("kept"), F.length(text).alias("length"))
    return F.element_at(F.transform(F.array(known), join), 1)


def mask_credentials(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by its kind in square brackets.

    Overlapping spans are masked as one. Texts without credentials, null ones too, stay as they are.
    """
    # The other columns travel under numbers, so that none of their names can clash.
    numbers = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    found = find_credentials(docs.withColumnsRenamed(numbers), keep_text=True)

    masked = F.when(F.size("spans") > 0, _masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.select(*(masked.alias("text") if c == "text" else F.col(numbers[c]).alias(c) for c in docs.columns))
