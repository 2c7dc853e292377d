"""Mixing sources of text to target weights by repeating and leaving out documents.

Each source gets a share of all words by its weight, but never more than ``most`` times what
it has; what it can't take goes to the others by weight. Target over size is the source's rate.
A document is taken as often as the whole part of the rate says, and once more with a chance
equal to the rest of it. That draw is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import free_name, join_small, pinned
from shelfwise.operators.ranking import rank_within

MOST = 3
SEED = 12


def n_words(text: Column) -> Column:
    """How many runs of characters other than ASCII white space a text has; none if null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: list[int]) -> DataFrame:
    """Add ``weight``: the weights in turn over the sources in order of code points, null last."""
    placed = rank_within(sources, [], [("source", "asc_nulls_last")], row_number="_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1
    return placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).drop("_place")


def with_targets(sources: DataFrame, most: float = MOST) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    The targets add up to the sum of all sizes. Where a source's share by weight is above
    ``most`` times its size, the target stops there and the excess is shared again among the
    others, until none is above. Each round reads two sums, so there may be any number of
    sources. Those without weight or words get a target of 0.
    """
    sources = pinned(sources)
    limit = F.col("source_size") * F.lit(float(most))
    total, capped, level = float(sources.agg(F.sum("source_size")).first()[0] or 0), -1, 0.0
    while True:
        above = F.col("weight") * F.lit(level) >= limit
        full, n, weight = sources.agg(F.sum(F.when(above, limit)), F.count_if(above), F.sum(F.when(~above, F.col("weight")))).first()
        if n == capped or not weight:
            break
        capped, level = n, (total - (full or 0.0)) / weight
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def source_targets(docs: DataFrame, size: str, weights: list[int], most: float = MOST) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` for each source of ``docs``."""
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    return with_targets(cycling_weights(sizes, weights), most)


def with_copies(docs: DataFrame, targets: DataFrame, text_hash: str, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` with its source's ``source_size`` and ``target``, and ``copies``,
    how often the mix takes it. These replace columns of the same names.

    Rows without a source form one of their own. The draw depends on doc_id and the column
    ``text_hash``, so rows that repeat both are taken equally often.
    """
    added = ["source_size", "target", "copies"]
    docs = docs.drop(*added)
    key = free_name(docs.columns, "of_source")  # a struct, in which nulls equal each other
    targets = targets.select(F.struct("source").alias(key), "source_size", "target")
    joined = join_small(docs.withColumn(key, F.struct("source")), pinned(targets), [key], "left")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.xxhash64(F.lit(seed), "doc_id", text_hash).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return joined.withColumn("copies", copies).select(*docs.columns, *added)


def mix(docs: DataFrame, weights: list[int], most: float = MOST) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, with its own columns.

    ``weights`` go in turn to the sources in order of code points. Null texts have no words
    but may be taken.
    """
    plain = {c: free_name(docs.columns, f"own_{c}") for c in ("source_size", "target", "copies") if c in docs.columns}
    named = docs.withColumnsRenamed(plain)
    hashed, copy = free_name(named.columns, "text_hash"), free_name(named.columns, "copy")
    targets = source_targets(docs.select("source", n_words(F.col("text")).alias("size")), "size", weights, most)
    taken = with_copies(named.withColumn(hashed, F.xxhash64("text")), targets, hashed).where("copies > 0")
    repeated = taken.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select(*[F.col(plain.get(c, c)).alias(c) for c in docs.columns])
