"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

1. Each text becomes its set of word shingles and the minima of universal hashes over it.
   Texts with equal sets are one *class*; from here on only one text of each class counts,
   so thousands of exact copies cost no more than one.
2. Classes that agree in a whole band of minima share a bucket. First each class is compared
   only with the first of its bucket, a number of pairs that is linear in the bucket's size.
   As near copies mostly descend from one text, this links most of them.
3. Classes of buckets that still hold several components are joined on their rarest
   shingles. Two sets that are alike enough must share one of these, at a place that leaves
   room for all they have in common, so no link between different texts is lost to the
   shortcut of step 2, and members of a large bucket that are not alike enough rarely meet.
4. Connected components of the confirmed links are the groups of near duplicates.

The lower the similarity threshold, the more bands of 4 minima there are (16 at 0.85, 23 at
0.80), so that a pair right at the threshold is missed with a chance below 1 in 100,000, and
less the more alike it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import free_memory, text_function
from shelfwise.llm.components import components
from shelfwise.llm.corpus import free_name, join_small, pinned
from shelfwise.llm.words import mixed, shingle_sets, utf8

ROWS = 4
#: The chance to miss a pair right at the threshold.
MOST_MISSED = 7.5e-6
#: Shingles are counted by this many of their hash values, whatever the size of the corpus.
#: The counts only decide an order, so shingles that share a count do no harm.
_CELLS = 1 << 16


def bands_for(percent: int) -> int:
    """The fewest bands that miss a pair of this similarity with a chance of ``MOST_MISSED`` at most."""
    agree = (percent / 100) ** ROWS
    return math.ceil(math.log(MOST_MISSED) / math.log1p(-agree)) if agree < 1 else 1


def _minima(sets: np.ndarray, counts: np.ndarray, n_hashes: int) -> np.ndarray:
    """For each non-empty set, its smallest value under each of ``n_hashes`` universal
    hash functions ``a * x + b`` modulo 2**64 with odd ``a``."""
    draw = np.random.default_rng(11).integers(0, 2**64, (2, n_hashes), dtype=np.uint64)
    starts = np.concatenate([[0], np.cumsum(counts[counts > 0])[:-1]]).astype(np.int64)
    found = np.empty((len(starts), n_hashes), np.uint64)
    for i, (a, b) in enumerate(draw.T):
        found[:, i] = np.minimum.reduceat(sets * (a | np.uint64(1)) + b, starts)
    return found


def _signatures(texts: list[bytes], size: int, n_bands: int) -> tuple[list, ...]:
    """Set size, two numbers that stand for the whole set, and band keys of each text."""
    sets, counts = shingle_sets(texts, size)
    full = counts > 0
    key = np.zeros((len(texts), 2), np.int64)
    bands: list = [[]] * len(texts)
    if full.any():
        starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]]).astype(np.int64)
        key[full, 0] = np.add.reduceat(sets, starts).view(np.int64)
        key[full, 1] = np.add.reduceat(mixed(sets + np.uint64(1)), starts).view(np.int64)
        minima = _minima(sets, counts, n_bands * ROWS).reshape(-1, n_bands, ROWS)
        joint = np.zeros(minima.shape[:2], np.uint64)
        for r in range(ROWS):
            joint = mixed(joint * np.uint64(31) + minima[:, :, r])
        for i, row in zip(np.flatnonzero(full), joint.view(np.int64)):
            bands[i] = row
    return counts, key[:, 0], key[:, 1], bands


def _signature_column(size: int, n_bands: int):
    @text_function("struct<n_shingles: bigint, key1: bigint, key2: bigint, bands: array<bigint>>")
    def signature(texts: pa.Array) -> pa.Array:
        *columns, bands = _signatures(list(utf8(texts)), size, n_bands)
        return pa.StructArray.from_arrays(
            [*map(pa.array, columns), pa.array(bands, pa.list_(pa.int64()))], ["n_shingles", "key1", "key2", "bands"])

    return signature


def _similar_column(size: int, percent: int):
    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, known = None, None
        for a, b in batches:
            verdicts = []
            for x, y in zip(utf8(a), utf8(b)):
                if y != last:  # neighbouring rows often share one side
                    last, known = y, shingle_sets([y], size)[0]
                own = shingle_sets([x], size)[0]
                common = len(np.intersect1d(own, known, assume_unique=True))
                verdicts.append(100 * common >= percent * (len(own) + len(known) - common))
            yield pa.array(verdicts, pa.bool_())
        free_memory()

    return similar


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many sets have a shingle of each cell."""
    def count(batches):
        total = np.zeros(_CELLS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                total += np.bincount(shingle_sets([text], size)[0] % np.uint64(_CELLS), minlength=_CELLS)
        free_memory()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    found = texts.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(_CELLS, np.int64)
    for row in found.collect():
        counts[row.cell] = row.n
    return counts


def _rarest_column(texts: DataFrame, size: int, percent: int):
    """The rarest shingles of a text, in one order for all texts, so many that a set of at
    most the same size that is alike enough has one of them."""
    shared = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, size))

    @text_function("array<bigint>")
    def rarest(column: pa.Array) -> pa.Array:
        found = []
        for text in utf8(column):
            own = shingle_sets([text], size)[0]
            order = np.lexsort((own, shared.value[own % np.uint64(_CELLS)]))
            found.append(own[order[:len(own) + 1 - -(-percent * len(own) // 100)]].view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return rarest


def _sharing_rare_shingles(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of classes in different components that may be alike enough, the larger
    set first. ``classes`` has ``class``, ``n_shingles``, ``component`` and ``text``; shingles
    are counted over ``texts``. Rows per shingle carry hashes of classes and components."""
    key = F.xxhash64("class")
    rare = pinned(classes.select(key.alias("key"), F.xxhash64("component").alias("of"), F.col("n_shingles").alias("n"), F.posexplode(
        _rarest_column(texts, size, percent)("text")).alias("place", "shingle")))
    # Members of one component need no comparison. So of each shingle, those in its largest
    # component, however many, only meet the others.
    held = rare.groupBy("shingle", "of").agg(F.count("*").alias("times")).groupBy("shingle").agg(
        F.max_by("of", "times").alias("largest"), F.count("*").alias("components")).where("components > 1")
    marked = rare.join(held, "shingle").select("shingle", "key", "of", "n", (F.col("n") - F.col("place")).alias("left"),
                                               (F.col("of") == F.col("largest")).alias("inside"))
    a, b = (marked.withColumnsRenamed({c: f"{c}_{side}" for c in marked.columns if c != "shingle"}) for side in "ab")
    # Alike sets have at least percent / (100 + percent) of their summed sizes in common. The
    # first shingle they share, in the common order, leaves that many in both.
    b = b.where(F.col("left_b") * (100 + percent) >= 2 * percent * F.col("n_b"))
    both = a.where("NOT inside_a").join(b, "shingle").union(a.where("inside_a").join(b.where("NOT inside_b"), "shingle"))
    found = both.where(
        ((F.col("n_a") > F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("key_a") > F.col("key_b")))
        & (F.col("of_a") != F.col("of_b")) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
        & (F.least("left_a", "left_b") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
    ).select("key_a", "key_b").distinct()
    for side in "ab":
        found = found.join(texts.select(F.col("class").alias(side), key.alias(f"key_{side}")), f"key_{side}")
    return found.select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full shingle sets are alike, saved."""
    texts = texts.withColumnRenamed("class", "_of")
    both = (pairs.join(texts, F.col("a") == F.col("_of")).withColumnRenamed("text", "text_a").drop("_of")
            .join(texts, F.col("b") == F.col("_of")).withColumnRenamed("text", "text_b").drop("_of"))
    return pinned(both.where(_similar_column(size, percent)("text_a", "text_b")).select("a", "b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if their sets of ``size``-word shingles share at least ``percent``
    per cent of their union. ``component_id`` is the smallest doc_id that links lead to and
    ``kept`` marks the rows that carry it. Texts without words, null ones included, are
    linked with nothing. Rows that repeat a doc_id with the same text get the same result.
    A row without doc_id gets the component of its text, null if no other row has one.
    """
    text_of = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    signed = pinned(docs.select(text_of.alias("class"), _signature_column(size, bands_for(percent))("text").alias("s")).select("class", "s.*"))
    classes = pinned(signed.where("n_shingles > 0 AND class.doc_id IS NOT NULL").groupBy("key1", "key2").agg(
        F.min("class").alias("class"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))

    members = classes.select("class", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    first = members.groupBy("band", "bucket").agg(
        F.min(F.struct("class", "n_shingles")).alias("first"), F.count("*").alias("n")).where("n > 1")

    def may_match(x, y):
        return F.least(x, y) * 100 >= F.greatest(x, y) * percent

    shared = pinned(members.join(first, ["band", "bucket"]))
    stars = shared.where((F.col("class") > F.col("first.class")) & may_match(F.col("n_shingles"), F.col("first.n_shingles"))
                         ).select(F.col("class").alias("a"), F.col("first.class").alias("b")).distinct()
    texts = pinned(join_small(docs.select(text_of.alias("class"), "text"), pinned(shared.select("class").distinct()),
                              ["class"], "left_semi").dropDuplicates(["class"]))
    links = _confirmed(stars, texts, size, percent)
    groups = components(links)

    def grouped(df: DataFrame, found: DataFrame) -> DataFrame:
        return join_small(df, found.withColumnRenamed("node", "class"), ["class"], "left").withColumn(
            "component", F.coalesce("component", "class"))

    placed = grouped(shared.select("band", "bucket", "class", "n_shingles"), groups)
    split = placed.groupBy("band", "bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = placed.join(split.select("band", "bucket"), ["band", "bucket"]).select("class", "n_shingles", "component").distinct()
    more = _confirmed(_sharing_rare_shingles(rest.join(texts, "class"), texts, size, percent), texts, size, percent)
    if not more.isEmpty():
        groups = components(links.union(more))

    names = grouped(classes.select("class", "key1", "key2"), groups).select(
        "key1", "key2", F.col("component.doc_id").alias("component_id"))
    named = signed.select("class.*", "n_shingles", "key1", "key2").join(names, ["key1", "key2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with its columns as they
    are. Of rows that repeat both doc_id and text, one stays."""
    # One column for both steps, so that they share one shuffle of the texts. Unlike plain
    # columns, structs with nulls in the same places are equal.
    key = free_name(docs.columns, "row_key")
    copies = near_duplicates(docs, size, percent).where("NOT kept").select(F.struct("doc_id", "text_hash").alias(key)).distinct()
    named = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return named.join(copies, key, "left_anti").dropDuplicates([key]).drop(key)
