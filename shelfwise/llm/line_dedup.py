"""Removing passages that a document shares with an earlier one, line by line.

Lines are compared by hash. From each line on, and back from each line, the shortest run of
lines with ``LEAST_WORDS`` words points to the first document that holds it. So every document
gets few earlier partners, however many others share the run, and as such runs cover any longer
passage from its first to its last line, no shared passage is without a partner.

The two line sequences are then aligned by patience diff: lines that occur once in both anchor
the alignment, and the stretches between anchors are aligned in turn. Runs of aligned lines with
``LEAST_WORDS`` words or more are deleted from the later document; shorter ones, such as
greetings and headings, stay. An alignment pairs each line once and in order, so passages that
are repeated or stand in another order are aligned once more, each by itself.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import free_memory
from shelfwise.llm.corpus import free_name, pinned
from shelfwise.llm.words import run_hashes

LEAST_WORDS = 50


def _anchors(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """The longest rising chain of lines that occur once in both stretches."""
    times_a, times_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    at = {x: j for j, x in enumerate(b[b0:b1], b0) if times_b[x] == 1}
    pairs = [(i, at[x]) for i, x in enumerate(a[a0:a1], a0) if times_a[x] == 1 and x in at]
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for n, (_, j) in enumerate(pairs):
        k = bisect_left(tops, j)
        before[n] = ends[k - 1] if k else -1
        tops[k:k + 1], ends[k:k + 1] = [j], [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal lines, rising in both, by patience diff."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 < a1 and b0 < b1 and (chain := _anchors(a, b, a0, a1, b0, b1)):
            for i, j in [*chain, (a1, b1)]:
                todo.append((a0, i, b0, j))
                a0, b0 = i, j  # the next stretch begins with the anchor itself
    return sorted(found)


def shortest_runs(lines: list[int], words: list[int], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the shortest runs with ``least`` words from each line on and
    back from each line."""
    total = np.concatenate([[0], np.cumsum(np.array(words, np.int64))])
    at = np.arange(len(total))
    end = np.searchsorted(total, total + least)
    start = np.searchsorted(total, total - least, side="right") - 1
    starts = np.concatenate([at[end < len(total)], start[start >= 0]])
    ends = np.concatenate([end[end < len(total)], at[start >= 0]])
    return starts, ends, run_hashes(np.array(lines, np.int64).view(np.uint64), starts, ends)


def _blocks(pairs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """First and last position in the first document of each stretch of neighbouring pairs."""
    start = 0
    for n in range(1, len(pairs) + 1):
        if n == len(pairs) or pairs[n] != (pairs[n - 1][0] + 1, pairs[n - 1][1] + 1):
            yield pairs[start][0], pairs[n - 1][0]
            start = n


def common_blocks(a: list[int], b: list[int], words: list[int], least: int) -> list[int]:
    """Positions in ``a`` of runs of lines with at least ``least`` words that are aligned with
    ``b``. An alignment pairs each line once and in order, so passages of ``b`` that ``a``
    repeats or has in another order are aligned once more by themselves."""
    total = np.concatenate([[0], np.cumsum(np.array(words, np.int64))])
    deleted = np.zeros(len(a), bool)

    def delete(pairs: list[tuple[int, int]], offset: int) -> None:
        for first, last in _blocks(pairs):
            if total[offset + last + 1] - total[offset + first] >= least:
                deleted[offset + first:offset + last + 1] = True

    delete(align(a, b), 0)
    known = dict(zip(a, words))
    # A line that only b has ends up in no common run, whatever its words.
    place = {run: (s, e) for s, e, run in zip(*map(np.ndarray.tolist, shortest_runs(b, [known.get(x, least) for x in b], least)))}
    for s, e, run in zip(*map(np.ndarray.tolist, shortest_runs(a, words, least))):
        if run in place and not deleted[s:e].all():
            delete(align(a[s:e], b[slice(*place[run])]), s)
    return np.flatnonzero(deleted).tolist()


def _runs_column(least: int):
    @F.arrow_udf("array<bigint>")
    def runs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lines, words in batches:
            yield pa.array([np.unique(shortest_runs(a.as_py(), w.as_py(), least)[2]).view(np.int64) for a, w in zip(lines, words)],
                           pa.list_(pa.int64()))
        free_memory()

    return runs


def _blocks_column(least: int):
    @F.arrow_udf("array<int>")
    def blocks(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for later, earlier, words in batches:
            yield pa.array([common_blocks(a.as_py(), b.as_py(), w.as_py(), least) for a, b, w in zip(later, earlier, words)],
                           pa.list_(pa.int32()))
        free_memory()

    return blocks


def _marks_column():
    @F.arrow_udf("array<boolean>")
    def marks(positions: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = []
        for at, n in zip(positions.to_pylist(), lengths.to_pylist()):
            marked = np.zeros(n, bool)
            marked[at] = True
            rows.append(marked)
        return pa.array(rows, pa.list_(pa.bool_()))

    return marks


def shared_blocks(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``deleted``, which tells for each line whether it goes,
    for the documents that share a block with an earlier one (a smaller doc_id)."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(key.alias("doc"), F.split("text", "\n").alias("lines"))
    sequences = pinned(lines.select(
        "doc", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("lines", lambda x: F.size(F.array_remove(F.split(x, r"[\x20\x09-\x0D]+"), ""))).alias("words"))
        .dropDuplicates(["doc"]))
    held = sequences.select("doc", F.explode(_runs_column(least)("hashes", "words")).alias("run"))
    first = held.groupBy("run").agg(F.min("doc").alias("earlier"), F.count("*").alias("docs")).where("docs > 1")
    pairs = held.join(first.drop("docs"), "run").where("doc > earlier").select("doc", "earlier").distinct()
    both = pairs.join(sequences, "doc").join(
        sequences.select(F.col("doc").alias("earlier"), F.col("hashes").alias("others")), "earlier")
    found = both.select(
        "doc", F.size("words").alias("lines"), _blocks_column(least)("hashes", "others", "words").alias("at"))
    # A filter before the grouping would align every pair a second time, in workers of its own.
    found = found.groupBy("doc", "lines").agg(F.flatten(F.collect_list("at")).alias("at")).where(F.size("at") > 0)
    return found.select("doc.*", _marks_column()("at", "lines").alias("deleted"))


def drop_shared_blocks(docs: DataFrame, least: int = LEAST_WORDS, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with shared blocks deleted from the later documents' texts.

    All columns stay, and so do all rows, unless ``drop_emptied`` leaves out the documents of
    which nothing remains. Rows without doc_id or text are unchanged.
    """
    deleted, found = free_name(docs.columns, "deleted"), shared_blocks(docs, least)
    found = found.select(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash"), F.col("deleted").alias(deleted))
    same = (docs["doc_id"] == found["_of"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    rest = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.get(F.col(deleted), i)), "\n")
    text = F.when(F.col(deleted).isNull(), docs["text"]).otherwise(rest)
    joined = docs.join(found, same, "left").select(*[
        text.alias(c) if c == "text" else docs[c] for c in docs.columns], F.col(deleted).isNotNull().alias(deleted))
    if drop_emptied:
        joined = joined.where(~F.col(deleted) | (F.col("text") != ""))
    return joined.drop(deleted)
