"""A training corpus from raw documents: five stages, each written as Parquet for the next.

Every stage takes ``(spark, docs, root)`` and works on all rows that the one before kept. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.credentials import mask_credentials
from ledgerlift.llm.encoding import default_tokenizer
from ledgerlift.llm.exact_copies import exact_copies
from ledgerlift.llm.jobs import is_held_out
from ledgerlift.llm.languages import fit_languages, identify_languages
from ledgerlift.llm.near_copies import near_copies
from ledgerlift.llm.packing import pack_documents
from ledgerlift.llm.storage import stored, stored_alone

SEQUENCE_TOKENS = 2048
# Shingles that two documents share at least if only one of them is to stay.
NEAR_COPY_PERCENT = 80
# Rows that go to or from Python at once. Spark and its Python workers each hold such batches, and texts are long.
BATCH_ROWS = 2_000


def use_small_batches(spark: SparkSession) -> None:
    """Limits the session's Arrow batches to ``BATCH_ROWS``, unless they are smaller already."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def in_a_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts in no language (null, or without a letter); fills in missing ``lang`` values.

    If no labelled text is there to learn from, missing values stay missing.
    """
    use_small_batches(spark)
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_languages(written.where(~is_held_out()))
    if model is None:
        return written
    return identify_languages(written, model).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def first_of_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], *order: Column) -> DataFrame:
    """``docs`` with only the first row by ``order`` of each group.

    ``grouped`` gives every ``doc_id`` a ``group``. If those of ``docs`` repeat, it gets row numbers instead.
    """
    unique = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()
    number = F.col("doc_id") if unique else F.monotonically_increasing_id()
    rows = docs.select(number.alias("row"), F.struct(*order).alias("order"), F.struct(*docs.columns).alias("document"))
    if not unique:
        # Written once, so that every later read finds the same numbers.
        rows = stored(rows, "numbered-documents")

    def ordered() -> DataFrame:
        groups = grouped(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "group")
        return groups.join(rows.select("row", "order"), "row")

    members = stored_alone(ordered, "document-groups")
    first = members.groupBy("group").agg(F.min(F.struct("order", "row"))["row"].alias("row")).select("row")
    # Written, so that its size is known: a short list is sent to the texts, which then need no shuffle.
    dropped = stored(members.join(first, "row", "left_anti").select("row"), "dropped-rows")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, only the longest original stays, then the one with the smallest id.

    Of a row that is repeated whole, one stays. Rows that share an id but not their text are separate documents.
    """
    return first_of_each(docs, lambda rows: exact_copies(rows).withColumnRenamed("text_sha256", "group"),
                         -F.coalesce(F.length("text"), F.lit(0)), F.col("doc_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    use_small_batches(spark)
    return first_of_each(docs, lambda rows: near_copies(rows, NEAR_COPY_PERCENT).withColumnRenamed("component_id", "group"),
                         F.col("doc_id"))


def without_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Credentials are masked; every document stays, and ``n_chars`` follows its new text."""
    masked = mask_credentials(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document with their places in training sequences."""
    use_small_batches(spark)
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("credentials", without_credentials),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table. What a stage kept stays in the work folder; its own working tables go."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored_alone(partial(stage, spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
