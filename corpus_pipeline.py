"""From raw documents to token ids: the cleaning steps of a training corpus in order.

Each stage takes the session, the documents that the stage before it kept, and the folder
with the other tables. Its result is saved before the next stage reads it, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import encode_documents
from shelfwise.llm.contamination import drop_contaminated
from shelfwise.llm.corpus import read
from shelfwise.llm.line_dedup import drop_shared_blocks
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.quality_rules import keep_good
from shelfwise.llm.queries import tokenizer_file
from shelfwise.sources.tables import zone_path


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, tokenizer_file("piece_bpe_32k.model"))


def delete_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_shared_blocks(docs, drop_emptied=True)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    encoded = encode_documents(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", delete_shared_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; the result of the last one."""
    docs, folder = read(spark, sf_dir, "documents"), zone_path(spark, "corpus", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
