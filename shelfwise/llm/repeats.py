"""Removing every byte that lies in a long string occurring more than once in a corpus.

This is substring deduplication as done with a suffix array: equal strings of ``length``
bytes are found by sorting, wherever they start. Sorting all suffixes of a corpus would move
each byte many times over. As with a difference cover, a sample of positions is named and
sorted first, chosen so that any two equal strings have a sampled position at the same
distance from their starts; only suffixes the sample can't tell apart are compared further.

1. Each string's sampled position is that of the smallest hash among its ``GRAM``-byte
   substrings, which gives the string its *name*. Neighbouring strings mostly share it, so
   they form one *stretch* of starts, about one for every 60 bytes. Names that occur once
   are settled: nothing in their stretches repeats.
2. Stretches of one name with equal content repeat as a whole.
3. The rest, a few per cent of all starts, are compared start by start.

Strings are compared by 64-bit hashes. Texts travel compressed, and only those with a
repeated name. All counts are combined before they are shuffled, so a passage that a third
of all documents share is no burden to one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import pinned
from shelfwise.llm.words import mixed, prefix_sums, utf8

LENGTH = 400
GRAM = 256
_STRETCH = ["name", "content", "first", "last"]


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from minima up to and from the
    bounds of blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1:width - 1 + n])


def stretches(text: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Name, content hash, and first and last start of each stretch of a text."""
    n = len(text) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32))
    sums, undo = prefix_sums(text)
    grams = mixed((sums[gram:] - sums[:-gram]) * undo[:len(text) - gram + 1])
    least = _window_minimum(grams, length - gram + 1)
    # A stretch ends where the sampled position changes, even to one with the same hash.
    ends = np.append(np.flatnonzero((least[1:] != least[:-1]) | (grams[:n - 1] == least[:-1])), n - 1)
    starts = np.append(0, ends[:-1] + 1)
    size = ends - starts + length
    content = mixed((sums[starts + size] - sums[starts]) * undo[starts] + size.astype(np.uint64))
    return least[starts].view(np.int64), content.view(np.int64), starts.astype(np.int32), ends.astype(np.int32)


def _lists(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    """One list of structs for each part, from its columns."""
    offsets = np.append(0, np.cumsum([len(p[0]) for p in parts])).astype(np.int32)
    columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names))


def _stretch_column(length: int, gram: int):
    @F.arrow_udf("array<struct<name: bigint, content: bigint, first: int, last: int>>")
    def found(texts: pa.Array) -> pa.Array:
        return _lists([stretches(t, length, gram) for t in [*utf8(texts), b""]], _STRETCH)[:len(texts)]

    return found


def _packed_column():
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.array([pack(t) for t in utf8(texts)], pa.binary())

    return packed


def _unpack(value: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(value.as_py())


def _string_column(length: int):
    @F.arrow_udf("array<struct<string: bigint, first: int>>")
    def strings(packed: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for text, own in zip(packed, spans):
            sums, undo = prefix_sums(_unpack(text))
            at = np.concatenate([np.arange(s["first"], s["last"] + 1, dtype=np.int32) for s in own.as_py()])
            parts.append((mixed((sums[at + length] - sums[at]) * undo[at]).view(np.int64), at))
        return _lists(parts, ["string", "first"])[1:]

    return strings


def cut(text: bytes, starts: list[tuple[int, int]], length: int) -> tuple[list[tuple[int, int]], bytes]:
    """The maximal runs of bytes covered by strings with these first to last starts, and
    the bytes that remain."""
    runs: list[list[int]] = []
    for first, last in sorted(starts):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + length)
        else:
            runs.append([first, last + length])
    bounds = [0, *[x for run in runs for x in run], len(text)]
    return [tuple(r) for r in runs], b"".join([text[a:b] for a, b in zip(bounds[::2], bounds[1::2])])


def _cut_column(length: int):
    @F.arrow_udf("struct<spans: array<struct<start: int, end: int>>, kept: binary>")
    def kept(packed: pa.Array, starts: pa.Array) -> pa.Array:
        rows = [cut(_unpack(t), [(s["first"], s["last"]) for s in own.as_py()], length) for t, own in zip(packed, starts)]
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array([[{"start": a, "end": b} for a, b in r[0]] for r in rows], spans), pa.array([r[1] for r in rows], pa.binary())],
            ["spans", "kept"])

    return kept


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``text_hash``, ``spans`` (start and end of each removed run, in bytes) and ``kept``
    (the remaining bytes) for each distinct text that has a string of ``length`` bytes which
    also starts anywhere else, in itself or in another row.

    ``text_hash`` is ``xxhash64(text)``. A text in several rows repeats as a whole if it is
    long enough. Null and shorter texts have no such string.
    """
    gram = length * GRAM // LENGTH
    texts = docs.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("text_hash"), "text")
    sampled = texts.select("text_hash", F.explode(_stretch_column(length, gram)("text")).alias("s")).select("text_hash", "s.*")
    names = pinned(sampled.groupBy("name").agg(
        F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")
    ).where("n > 1").select("name", (F.col("low") != F.col("high")).alias("mixed")))
    live = sampled.join(names, "name").groupBy("text_hash").agg(
        F.collect_set(F.struct("mixed", "content", "first", "last")).alias("stretches"))
    packed = texts.select("text_hash", _packed_column()("text").alias("packed")).groupBy("text_hash").agg(
        F.count("*").alias("copies"), F.first("packed").alias("packed"))
    live = pinned(packed.join(live, "text_hash"))

    # Of equal stretches under a mixed name, one speaks for all.
    unsure = live.select("text_hash", "copies", F.explode(F.filter("stretches", lambda s: s.mixed)).alias("s"))
    equal = pinned(unsure.groupBy("s.content").agg(
        F.sum("copies").alias("n"), F.min(F.struct("text_hash", "s.first", "s.last")).alias("one")))
    asked = equal.groupBy("one.text_hash").agg(F.collect_list(F.struct("one.first", "one.last")).alias("spans"))
    strings = live.select("text_hash", "packed").join(asked, "text_hash").select(
        "text_hash", F.explode(_string_column(length)("packed", "spans")).alias("s")).select("text_hash", "s.*")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    single = strings.join(twice, "string").select("text_hash", "first", F.col("first").alias("last"))

    whole = live.select("text_hash", F.explode(F.filter("stretches", lambda s: ~s.mixed | (F.col("copies") > 1))).alias("s"))
    again = unsure.join(equal.where("n > 1").select("content"), F.col("s.content") == F.col("content")).select("text_hash", "s.first", "s.last")
    starts = whole.select("text_hash", "s.first", "s.last").union(again).union(single).groupBy("text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("starts"))
    return live.select("text_hash", "packed").join(starts, "text_hash").select(
        "text_hash", _cut_column(length)("packed", "starts").alias("c")).select("text_hash", "c.*")
