"""One job per corpus operator, over the tables in a folder.

Each reads whole tables and returns one row per document or page.  Texts and spans are
the operators' own results; the jobs turn them into counts and digests that are easy to
store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontamination, fingerprints, html_extraction, licenses, line_dedup, mixing, near_duplicates, pii, repeats, secrets, toxicity


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The lexicon of two thirds of the labelled documents; the rest stays for testing."""
    learnable = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) != 1
    return toxicity.learn_lexicon(docs, labels.where(learnable))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity_lexicon(docs, labels))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the benchmark passages of ten words that they repeat."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    index = decontamination.build_index(docs)
    found = decontamination.find_windows(index, items, window=10)
    return found.select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words",
        F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that three or more of them share."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = line_dedup.dedup_lines(docs.select("doc_id", "text"), min_docs=3, min_chars=20)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and in which blocks of a training run, each document is taken."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "tokens", "copies", "blocks")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    linked = near_duplicates.link_documents(docs)
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near they stay after half a text is overwritten."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return fingerprints.compare_with_edits(docs).withColumnRenamed("id", "doc_id")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digest(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts of the ``base`` kinds, their digest, and the list of all ``spans``."""
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(_listed(of_kinds(*base)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return _span_digest(docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("spans")), ("assign", "access", "hex"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur elsewhere too."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return repeats.cut_repeats(docs, length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = html_extraction.extract_text(pages.select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return _span_digest(pii.find_personal_data(docs.select("doc_id", "text")), pii.BASE)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or quotes.

    The base labels are those of three phrases; their places are counted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    base = F.filter("licenses", lambda p: p["label"].isin("cc-by", "gpl", "reserved"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["first"].cast("long"))
    cover = F.coalesce(F.array_max(F.transform("licenses", lambda p: p["cover"])), F.lit(0.0))
    return licenses.find_licenses(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"), cover.alias("score"))
