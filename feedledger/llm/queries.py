"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm.archives import index_captures, read_captures, write_archives
from feedledger.llm.decontamination import contaminated
from feedledger.llm.embeddings import near_embeddings
from feedledger.llm.extraction import extract_articles
from feedledger.llm.infilling import fill_in_middle, restored
from feedledger.llm.interactions import audit_filters
from feedledger.llm.minhash import near_duplicates
from feedledger.llm.mixing import mix_sources
from feedledger.llm.passages import remove_repeated_passages
from feedledger.llm.personal import KINDS, find_personal_data
from feedledger.llm.quality import score_quality
from feedledger.llm.storage import table
from feedledger.llm.toxicity import score_toxicity

#: Scores from here on count as label 1.
DECISION = 0.3


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring."""
    scores = score_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), _fold(5) != 0)
    return _judged(scores, _fold(5) == 0)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for measuring."""
    scores = score_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), _fold(4) != 2)
    return _judged(scores, _fold(4) == 2)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(table(spark, sf_dir, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the passage."""
    return contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mix_sources(table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice."""
    cut = remove_repeated_passages(table(spark, sf_dir, "documents"))
    return cut.withColumn("rest", F.make_valid_utf8(F.col("rest").cast("string"))).withColumnRenamed("rest", "text")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return near_embeddings(table(spark, sf_dir, "embeddings"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to an archive, indexed, and read back through the index."""
    return read_captures(index_captures(write_archives(table(spark, sf_dir, "pages")))).drop("payload")


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(table(spark, sf_dir, "pages"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove, keep and lose in every order, for each language."""
    return audit_filters(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document made ready for filling in its middle, with digests of the result and of the text rebuilt from it."""
    made = restored(fill_in_middle(table(spark, sf_dir, "documents")))
    digests = [F.sha2(c, 256).alias(f"{name}_sha256") for name, c in (("output", F.col("output")), ("restored", F.col("restored")))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data; the counts and the digest are of what the rules find."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(table(spark, sf_dir, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    by_rule = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
