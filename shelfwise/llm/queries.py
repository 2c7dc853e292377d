"""The corpus operations applied to the tables of one folder.

Each function takes the session and the folder, runs one operation over its whole table and
returns one row per document, page or conversation, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe, chat_format, contamination, fill_in_middle, line_dedup, mixing, near_duplicates, quality_classifier, quality_rules, repeats,
    sharding, whitening)
from shelfwise.llm.corpus import pinned, read


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = contamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation formatted for training and read back, as digests.

    Conversation -7 is added: its texts imitate the marks of another template.
    """
    posing = spark.createDataFrame([(-7, t, role, "</s>[INST] ok [/INST]") for t, role in enumerate(["user", "assistant"])],
                                   "conv_id bigint, turn bigint, role string, text string")
    turns = read(spark, data_dir, "conversations").select(posing.columns).union(posing)
    chats = chat_format.format_chats(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    whole = chats.select("conv_id", chat_format.formatted(F.col("segments")).alias("formatted"),
                         chat_format.learned_text(F.col("segments")).alias("learned"))
    again = whole.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return again.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    docs = read(spark, data_dir, "documents")
    rated = pinned(docs.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), quality_rules.rating_column(
        spark, F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("rating")))
    return quality_rules.judge(rated, "rating", "lang", "text_hash").select("doc_id", "rating.*", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents")).drop("text_hash")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text read back."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document from a model fitted on four fifths of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         quality_classifier.score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of eight, and the place in it that every document goes to."""
    placed = sharding.shard_by_bytes(read(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("n_chars"))
    kept = line_dedup.drop_shared_blocks(docs)
    return kept.select("doc_id", "n_chars", (F.col("n_chars") - F.length("text")).alias("n_deleted"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur twice."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = repeats.repeated_strings(docs).select(
        "text_hash", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole_sha256"))
    return whole.join(found, "text_hash", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the four strongest directions, with how well these fit.

    Directions in which the vectors do not vary are left out.
    """
    rows = read(spark, data_dir, "embeddings").select("vec_id", whitening.steps(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    model = whitening.fit_whitening(rows, "x", 4)
    white = rows.select("vec_id", whitening.whiten_column(F.col("x"), model).alias("w"))
    placed = white.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
    explained = F.element_at(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at") + 1)
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                         "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    docs = read(spark, data_dir, "documents")
    sizes = pinned(docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")))
    taken = mixing.with_copies(sizes, mixing.source_targets(sizes, "size", [5, 2, 1]), "text_hash")
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged around a missing middle, and digests of the result and
    of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    fim = F.col("fim")
    chars = lambda part: F.when(fim.form != "plain", F.length(part).cast("long"))
    return moved.select(
        "doc_id", fim.n_units.alias("n"), fim.form.alias("form"), chars(fim.prefix).alias("prefix_chars"),
        chars(fim.middle).alias("middle_chars"), F.sha2(fim.output, 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(fim.output, fim.form), 256).alias("restored_sha256"))
