"""The operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder and returns one row for each
document, page, vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    bpe, centroid_clusters, chat_format, collocations, embedding_dedup, line_dedup, mixing, near_dedup, pii,
    quality_rules, sharding,
)
from eventide.llm.shared import materialise, words
from eventide.session import prepare


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def site_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(page_id, text, n_lines, n_dropped): the visible text of every page without its site's boilerplate."""
    pages = materialise(table(spark, sf_dir, "pages").select(
        "page_id", line_dedup.site_of(F.col("url")).alias("site"),
        line_dedup.page_lines(F.col("html")).alias("lines")), "line_dedup")
    cleaned = line_dedup.drop_site_boilerplate(pages, F.col("site"), F.col("lines"))
    return cleaned.select("row.page_id", "text", "n_lines", "n_dropped")


def quality_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot: counts at most one apart, equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = materialise(table(spark, sf_dir, "documents").select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("text", F.length("text")).alias("hash"),
        F.col("text").isNull().alias("no_text")), "sharding")
    link = F.when(~F.col("no_text"), F.col("hash"))
    placed = sharding.balanced_shards(docs.select("id", link.alias("link")))
    return docs.join(placed, "id").select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix to target weights takes, and into which shards."""
    docs = materialise(table(spark, sf_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mixing")
    mixed = mixing.mix(docs, F.col("doc_id"), F.col("source"), F.col("size"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "first_shard", "again_shard")


def word_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = bpe.encode_texts(table(spark, sf_dir, "documents"), "doc_id", "text", word_vocabulary(), digests=True)
    return encoded.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's near-duplicate class and whether it is the one to keep."""
    classes = near_dedup.near_duplicates(table(spark, sf_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", "kept")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates with its label, and its component."""
    return embedding_dedup.near_vectors(table(spark, sf_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, sf_dir, "documents"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster, distances and a digest of the centroid."""
    embeddings = table(spark, sf_dir, "embeddings")
    vectors = centroid_clusters.integer_vectors(embeddings, "vec_id", F.col("embedding"), 64)
    found, centroids = centroid_clusters.cluster(vectors)
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, components string")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).join(digests, "cluster")
    total = sums.agg(F.sum("sum").cast("long")).scalar()
    facts = sums.select("cluster", F.col("sum").cast("long").alias("cluster_inertia"), total.alias("inertia"),
                        F.sha2("components", 256).alias("centroid_sha256"))
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of personal data in every document, its spans, and a digest of the pattern spans."""
    found = pii.personal_spans(table(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"), *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """One row a conversation with digests of its turns and targets, read back from its windows."""
    windows = materialise(chat_format.chat_windows(conversations), "chat")
    chars = windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"))
    read = chat_format.read_windows(windows)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.array_join("targets", "")
    return read.join(chars, "conv_id").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars")
