"""The operators applied to a folder of tables: each job takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.chat_trees import format_conversations, read_conversations
from ledgerlift.llm.credentials import STRONG, find_credentials, span_count, span_text
from ledgerlift.llm.encoding import default_tokenizer
from ledgerlift.llm.exact_copies import exact_copies
from ledgerlift.llm.languages import fit_languages, identify_languages
from ledgerlift.llm.near_copies import near_copies
from ledgerlift.llm.packing import pack_documents
from ledgerlift.llm.quality import fit_quality, score_quality, text_statistics
from ledgerlift.llm.storage import stored
from ledgerlift.llm.token_files import read_tokens, write_tokens
from ledgerlift.llm.top_matches import top_matches
from ledgerlift.llm.word_table import decode_documents, encode_documents
from ledgerlift.session import new_run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which one of each text stays."""
    return exact_copies(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, root, "documents"), default_tokenizer("word_bpe_49k.json"))


def is_held_out() -> Column:
    """A quarter of the documents, by their id: the language model never sees them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, root, "documents").withColumn("held_out", is_held_out())
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' byte-level ids to token files; length and checksum of each as read back."""
    path = new_run_folder(spark, "token-files")
    write_tokens(_table(spark, root, "documents"), default_tokenizer("byte_bpe_50k.json"), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_words(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's word-level ids and of the text they decode to."""
    tokenizer = default_tokenizer("word_bpe_49k.json")
    decoded = decode_documents(encode_documents(_table(spark, root, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents hold credentials."""
    found = find_credentials(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *(span_count("base", kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nearly all of their shingles, and the one that stays."""
    return near_copies(_table(spark, root, "documents"), percent=85)


def whole_numbers(vector: str) -> Column:
    """Components as 64ths, rounded down; null for a vector that is null or has a component without a value."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(parts, lambda x: F.floor(x * 64)))


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = (_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers("embedding").alias("vector"))
               .where("vector IS NOT NULL"))
    return top_matches(vectors, vectors.where(F.col("id") % 20 == 0))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into prefix trees and describe each as read back from them."""
    tokenizer = default_tokenizer("byte_bpe_50k.json")
    trees = stored(format_conversations(turns, tokenizer), "chat-trees")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_conversations(trees, tokenizer).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, learned from the labels of those that aren't held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    measured = stored(text_statistics(_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text")), "text-statistics")
    labels = _table(spark, root, "labels").select("doc_id", "quality")
    model = fit_quality(measured.where("not held_out").join(labels, "doc_id"))
    return score_quality(measured, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
