"""From raw documents to token ids: five stages, each of which works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import exact_dedup, mixing, piece_bpe, simhash, toxicity
from cardlake.llm.queries import SOURCE_WEIGHTS, toxicity_model
from cardlake.llm.tables import read_table, store


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Documents that the toxicity model lets pass."""
    return toxicity.without_toxic(docs, toxicity_model(spark, corpus))


def drop_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """One document of each identical text."""
    return exact_dedup.without_copies(docs, keep="max")


def drop_near_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, in random order."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).drop("copy")


def tokenise(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    model = piece_bpe.read_model(piece_bpe.default_model_path())
    return (docs.select("doc_id", "lang", "source", "text", piece_bpe.encode(spark, F.col("text"), model).alias("ids"))
            .withColumn("decoded", piece_bpe.decode(spark, F.col("ids"), model))
            .select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip")))


STAGES = [
    ("toxicity filter", drop_toxic),
    ("exact de-duplication", drop_copies),
    ("near-de-duplication", drop_near_copies),
    ("source mixing", mix),
    ("tokenising", tokenise),
]


def run(spark: SparkSession, corpus: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again by the next stage."""
    docs = read_table(spark, corpus, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, corpus), name.replace(" ", "-"))
    return docs
