"""The corpus pipeline: from raw documents to a deduplicated, decontaminated training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps,
with the columns of ``docs``; the last one adds how often and where the mix takes each.
``run`` stores every stage's result as Parquet and reads it back for the next one, so a
lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontamination, line_dedup, mixing, near_duplicates, toxicity
from footfall.llm.storage import stored

#: Documents with at least this toxicity score are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, scored with a lexicon learned from ``labels``."""
    lexicon = toxicity.learn_lexicon(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, lexicon, score_col="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that three or more of them share."""
    cut = line_dedup.dedup_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten-word passage of ``benchmark``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: every document, with its copies and their blocks."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
