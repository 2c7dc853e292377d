"""Finding benchmark passages in training documents by winnowing.

A *window* is ``WINDOW`` consecutive words of a benchmark item, or a whole shorter item.
Documents and items are reduced to fingerprints: of every few neighbouring word k-grams,
only the one with the smallest hash. Two texts that share a span as long as the shortest
window select the same k-gram in it, so joining the fingerprints misses no window. Around
each match the windows that contain it are then compared word for word.

Documents are cut into overlapping pieces, so a very long one is many small rows. Each piece
also sends one row without a fingerprint through the joins, its *roll call*; thus documents
without any hit come out of the same single scan, with their word counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import join_small, pinned

WINDOW = 13
GRAM = 5
PIECE = 4000
#: Low bits of a packed fingerprint that hold its position in the piece.
_PLACE = (1 << 13) - 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters a to z and characters beyond ASCII."""
    split = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(split, ""), F.array().cast("array<string>"))


def _positions(first: Column | int, last: Column) -> Column:
    """Whole numbers from first to last, none if last is smaller."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _fingerprints(df: DataFrame, words: str, gram: int, span: int) -> DataFrame:
    """Add ``prints``: the winnowed k-grams of an array of words, each as the high bits of
    its hash with its position in the low bits."""
    packed = df.withColumn("grams", F.transform(
        _positions(0, F.size(words) - gram),
        lambda i: F.xxhash64(F.slice(words, i + 1, gram)).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long"))))
    width = span - gram + 1
    smallest = F.transform(_positions(0, F.size("grams") - width), lambda i: F.array_min(F.slice("grams", i + 1, width)))
    return packed.withColumn("prints", F.array_distinct(smallest) if width > 1 else F.col("grams")).drop("grams")


def _pieces(df: DataFrame, keep: list[str]) -> DataFrame:
    """Explode ``words`` into pieces with ``first``, the position of the piece's own first
    word, and ``WINDOW - 1`` words of context on either side."""
    context = WINDOW - 1
    piece = lambda at: F.struct(at.alias("first"), F.slice(  # the context is shorter at the start
        "words", F.greatest(at - context, F.lit(0)) + 1, F.least(at, F.lit(context)) + PIECE + context).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    return df.select(*keep, F.explode(F.transform(starts, piece)).alias("p")).select(*keep, "p.first", "p.words")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words
    inside an occurrence of any window), ``items`` (ids of the items with occurring windows,
    as sorted strings) and ``n_items``.

    Null texts have no words. Items without words have no window; those without an id share
    the empty id. Rows with equal doc_id and text have equal results.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    span = items.agg(F.min("length")).first()[0] or WINDOW
    gram = min(GRAM, span)
    starts = _positions(0, F.size("words") - F.col("length"))
    windows = items.select("item", "length", F.explode(F.transform(starts, lambda i: F.array_join(
        F.slice("words", i + 1, F.col("length")), " "))).alias("window"))
    windows = pinned(windows.groupBy("length", "window").agg(F.collect_set("item").alias("items")))
    prints = _fingerprints(_pieces(items, ["length"]), "words", gram, span).select(
        "length", F.explode("prints").alias("print")).select("length", F.col("print").bitwiseAND(F.lit(~_PLACE)).alias("print"))
    roll_call = docs.sparkSession.range(1).select(F.lit(0).alias("length"), F.lit(0).cast("long").alias("print"))
    prints = pinned(prints.union(roll_call).groupBy("print").agg(F.collect_set("length").alias("lengths")))

    key = ["doc_id", "text_hash", "n_words"]
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    pieces = _pieces(words.withColumn("n_words", F.size("words").cast("long")), key)
    reach = WINDOW - gram
    place = F.col("v").bitwiseAND(F.lit(_PLACE)).cast("int")
    marked = _fingerprints(pieces, "words", gram, span).select(
        *key, "first", "words", F.explode(F.concat("prints", F.array(F.lit(0).cast("long")))).alias("v"))
    around = marked.select(
        *key, "first", F.col("v").bitwiseAND(F.lit(~_PLACE)).alias("print"),
        (F.col("first") - F.least("first", F.lit(WINDOW - 1)) + place).alias("at"),
        F.least(place, F.lit(reach)).alias("before"),
        F.slice("words", F.greatest(place - reach, F.lit(0)) + 1, F.least(place, F.lit(reach)) + WINDOW).alias("near"))

    # Every window of a matching item's length that contains the matching k-gram.
    def containing(length: Column) -> Column:
        start = F.greatest(F.col("before") - (length - gram), F.lit(0))
        last = F.least(F.col("before"), F.size("near") - length)
        return F.when(length > 0, F.transform(_positions(start, last), lambda i: F.struct(
            length.alias("length"), (F.col("at") - F.col("before") + i).alias("start"),
            F.array_join(F.slice("near", i + 1, length), " ").alias("window")))).otherwise(F.array(F.struct(
                F.lit(0).alias("length"), F.lit(0).alias("start"), F.lit("").alias("window"))))

    found = join_small(around, prints, ["print"]).select(
        *key, "first", F.explode(F.flatten(F.transform("lengths", containing))).alias("w")).select(*key, "first", "w.*")
    present = windows.union(docs.sparkSession.range(1).select(F.lit(0), F.lit(""), F.array().cast("array<string>")))
    hits = join_small(found, pinned(present), ["length", "window"])

    by_piece = hits.groupBy(*key, "first").agg(
        F.collect_set(F.when(F.col("length") > 0, F.struct("start", "length"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.count_if((F.col("length") == 0) & (F.col("first") == 0)).alias("rows"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1))))
    own = F.filter(covered, lambda i: (i >= F.col("first")) & (i < F.col("first") + PIECE))
    whole = by_piece.withColumn("n_hit", F.size(own).cast("long")).groupBy(*key).agg(
        F.sum("n_hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sum("rows").cast("int").alias("rows"))
    return whole.select(*key, "n_hit", "items", F.size("items").cast("long").alias("n_items"),
                        F.explode(F.sequence(F.lit(1), "rows")).alias("_row")).drop("_row")


def is_contaminated() -> Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they are."""
    bad = contamination(docs, benchmark).where(is_contaminated()).select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(bad["doc_id"]) & (F.xxhash64(docs["text"]) == bad["text_hash"])
    return docs.join(bad, same, "left_anti")
