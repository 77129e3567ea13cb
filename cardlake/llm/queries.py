"""The corpus operators applied to whole tables, one function of a session and a corpus folder each.

A corpus folder holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (exact_dedup, license_scan, mixing, personal_data, piece_bpe, repeats, simhash, toxicity, turn_repair,
                          url_filter, vector_codes, vector_dedup, web_archive)
from cardlake.llm.tables import read_table, store
from cardlake.session import work_dir

#: Share of each source in the training mix.  The largest source is cut back; all others share the rest.
SOURCE_WEIGHTS = {"src0": 0.10, "src1": 0.08, "src2": 0.08}


def license_matches(spark: SparkSession, corpus: str) -> DataFrame:
    """Documents with a known license notice, and where it stands."""
    return license_scan.license_matches(read_table(spark, corpus, "documents"))


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Personal identifiers of each document: numbers by kind, and spans with and without the discovered ones."""
    found = personal_data.personal_data(read_table(spark, corpus, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *(_count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(personal_data.ordered(F.concat("base", "found"))).alias("spans"))


def _count(kind: str):
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, corpus, "pages"))


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Pages written as web archives, made readable by record, and read back."""
    raw, ready = work_dir(spark, "archives-raw"), work_dir(spark, "archives")
    web_archive.write_archives(read_table(spark, corpus, "pages"), raw)
    web_archive.normalise_archives(spark, raw, ready)
    return web_archive.read_archives(spark, ready)


def mixed_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Documents replicated so that sources reach their share of the training mix, in random order."""
    return mixing.mix_sources(read_table(spark, corpus, "documents"), SOURCE_WEIGHTS)


def held_out(doc_id):
    """Whether a document is kept from training, to measure the model on it."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, corpus: str) -> toxicity.ToxicityModel:
    """A model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, corpus, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(read_table(spark, corpus, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Toxicity of each document, with the offending characters."""
    scored = toxicity.toxicity(F.col("text"), toxicity_model(spark, corpus))
    return (read_table(spark, corpus, "documents").select("doc_id", scored.alias("found"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"))


def tokenised_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text decoded from them."""
    model = piece_bpe.read_model(piece_bpe.default_model_path())
    ids = piece_bpe.encode(spark, F.col("text"), model)
    return (read_table(spark, corpus, "documents").select("doc_id", ids.alias("ids"))
            .withColumn("decoded", piece_bpe.decode(spark, F.col("ids"), model))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def exact_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Groups of documents with identical texts, of which the newest stays."""
    return exact_dedup.exact_duplicates(read_table(spark, corpus, "documents"), keep="max")


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits at most."""
    return simhash.simhash_groups(read_table(spark, corpus, "documents"))


def near_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """Links between embeddings that point almost the same way, and their groups."""
    return vector_dedup.vector_links(read_table(spark, corpus, "embeddings"))


def documents_without_repeats(spark: SparkSession, corpus: str) -> DataFrame:
    """Size of each document, and number, size and rest of the passages in it that occurred before."""
    cut = repeats.without_repeats(read_table(spark, corpus, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Codes of the embeddings with their errors, in total by label too, and a digest of the codebooks."""
    coded, books = vector_codes.compressed_vectors(read_table(spark, corpus, "embeddings"))
    coded = store(coded, "vector-codes")
    digests = [F.when(F.col("size") == size, hashlib.sha256(",".join(str(x) for book in parts for x in book.ravel()).encode()).hexdigest())
               for size, parts in books.items()]
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.coalesce(*digests, F.lit(None).cast("string")).alias("codebooks_sha256")))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired turns of each of the ``conversations``, also of those without a turn.

    The digest is SHA-256 over ``role:text`` of the turns that are left, joined by line feeds.
    """
    numbered = turn_repair.numbered_turns(turns)
    made = turn_repair.edits(numbered)
    report = turn_repair.repair_report(numbered, made)
    left = turn_repair.repaired_turns(numbered, made).groupBy(F.col("conv_id").alias("id")).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("step", F.concat_ws(":", "role", "text").alias("turn")))), lambda t: t["turn"]), "\n").alias("repaired"))
    every = conversations.select(F.col("conv_id").cast("long").alias("conversation")).distinct()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (every.join(report, F.col("conversation").eqNullSafe(F.col("conv_id")), "left")
            .join(left, F.col("conversation").eqNullSafe(F.col("id")), "left")
            .select(F.col("conversation").alias("conv_id"), *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers),
                    F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256")))
