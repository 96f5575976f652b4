"""Corpus jobs of (spark, folder) over the tables documents, benchmark, labels, pages and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt.llm.chat_format import conversation_digests, format_conversations
from takt.llm.decontamination import contaminated
from takt.llm.exact_dedup import exact_duplicates
from takt.llm.fill_middle import fill_in_middle, restored
from takt.llm.filter_audit import compare_orders, failed_filters
from takt.llm.html_text import main_text
from takt.llm.jaccard_join import similar_groups
from takt.llm.license_scan import find_licenses, labels
from takt.llm.line_dedup import remove_repeated_passages
from takt.llm.packing import pack
from takt.llm.quality import score_quality
from takt.llm.token_counts import context_limits, length_histogram
from takt.llm.tokens import tokenizer_path
from takt.llm.toxicity import score_toxicity
from takt.session import materialize
from takt.sources.tables import read_table


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten consecutive words of a benchmark item, and of which items."""
    found = contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus cut into unpadded sequences of at most 2048 tokens, with a checksum of each."""
    return pack(read_table(spark, folder, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of every group of documents with equal text."""
    return exact_duplicates(read_table(spark, folder, "documents"), hash_all=True)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and losses of the whole corpus for every context limit."""
    histogram = materialize(length_histogram(read_table(spark, folder, "documents"), tokenizer_path()), "token-lengths")
    return context_limits(histogram)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 90 percent."""
    return similar_groups(read_table(spark, folder, "documents"), percent=90, width=3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, as the labels mark it."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, as the labels mark it."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def conversation_round_trip(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, and digests of what a reader gets back."""
    return conversation_digests(format_conversations(conversations))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and the digest of the text read back from that."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices of every document, and how surely it names a licence."""
    phrases = F.filter("spans", lambda s: s["phrase"])
    return find_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"), F.array_max(phrases["first_word"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans.share")), F.lit(0.0)).alias("score"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order in which they can be applied."""
    return compare_orders(failed_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
