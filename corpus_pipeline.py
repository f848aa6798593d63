"""Prepare a folder's documents for training: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, sf_dir), works on all documents that the one
before it kept and returns documents of the same columns; the last one returns
the mix: which documents it takes, and how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm.decontamination import contaminated
from feedledger.llm.minhash import near_duplicates
from feedledger.llm.mixing import mix_sources
from feedledger.llm.passages import remove_repeated_passages
from feedledger.llm.queries import DECISION
from feedledger.llm.storage import saved, table
from feedledger.llm.toxicity import score_toxicity


#: Bytes of a passage that may not occur twice: about 50 short words.
PASSAGE_BYTES = 250


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole, with its text and a key in place of its doc_id.

    The key tells rows apart where a doc_id is null or repeated, and sorts by it.
    """
    text = F.concat(F.lit("text:"), F.col("text"))
    key = F.struct("doc_id", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"))
    return docs.select(F.struct(*docs.columns).alias("row"), "text", key.alias("doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    scores = score_toxicity(docs, table(spark, sf_dir, "labels"), F.lit(True), whole_rows=True)
    return scores.where(F.col("score") < DECISION).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles, the one of the smallest doc_id."""
    keyed = _keyed(docs)
    kept = near_duplicates(keyed).where("kept").select("doc_id").distinct()
    return keyed.join(kept, "doc_id").dropDuplicates(["doc_id"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of PASSAGE_BYTES that occur twice; characters cut apart go too."""
    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeated_passages(docs.select(F.struct(*others).alias("doc_id"), "text"), PASSAGE_BYTES)
    whole = F.regexp_replace(F.make_valid_utf8(F.col("rest").cast("string")), "�", "")
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("rest").cast("string"))
    cut = cut.select("doc_id.*", text.alias("text"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    leaks = saved(contaminated(keyed, table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return keyed.join(leaks, "doc_id", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies of each."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each on the written result of the last."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
