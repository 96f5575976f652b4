"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, documents, folder) whose result is written
as Parquet and read by the next one.  All but the last return the columns of
the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt.llm.decontamination import decontaminate
from takt.llm.jaccard_join import one_per_group
from takt.llm.line_dedup import remove_repeated_passages
from takt.llm.packing import pack
from takt.llm.quality import good_documents
from takt.llm.tokens import tokenizer_path
from takt.session import materialize
from takt.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those with nothing else go."""
    cut = remove_repeated_passages(docs)
    size = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where("lines_removed = 0 or text <> ''").withColumn("n_chars", size).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose five-word shingles agree to 80 percent."""
    return one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Unpadded sequences of at most 2048 tokens."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_passages),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
