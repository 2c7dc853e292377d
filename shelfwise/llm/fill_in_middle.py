"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut in three at the ends of *units*: runs of letters A to Z, and every other
character by itself. So no cut splits an English word or a character's bytes. The parts are
put in the order prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each
behind its mark.

To find the end of the k-th unit, eight bytes at a time are read as one 64-bit number. Plain
arithmetic on it sets the highest bit of every byte that ends a unit; counting those bits and
adding up the counts leads to the right eight bytes, and a multiplication to the byte itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import free_memory, slices
from shelfwise.llm.corpus import free_name
from shelfwise.llm.words import utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: In per cent: texts that are rearranged, and those of them with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20


def _each(byte: int) -> np.uint64:
    """A 64-bit number with this value in each of its bytes."""
    return np.uint64(byte * 0x0101010101010101)


_HIGH, _ONES, _8, _56 = _each(0x80), _each(1), np.uint64(8), np.uint64(56)


def unit_ends(words: np.ndarray) -> np.ndarray:
    """For UTF-8 text as little-endian 64-bit numbers, the same with just the highest bit of
    each byte that ends a unit. Every byte after the text must be zero and counts as a unit."""
    low = (words & ~_HIGH) | _each(0x20)  # seven bits, as lower case
    letter = (low + _each(0x80 - ord("a"))) & ~(low + _each(0x7F - ord("z"))) & ~words & _HIGH
    inside = words & ~(words << np.uint64(1)) & _HIGH  # bytes 10xxxxxx continue a character

    def following(marks: np.ndarray) -> np.ndarray:
        return (marks >> _8) | np.append(marks[1:] << _56, np.uint64(0))

    return ((letter & ~following(letter)) | (~letter & ~following(inside))) & _HIGH


def select_mark(marks: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Which byte, from 0, holds the k-th mark (from 1) of each 64-bit number."""
    upto = (marks >> np.uint64(7)) * _ONES  # in each byte, the marks up to and including it
    return 8 - np.bitwise_count(((upto | _HIGH) - k.astype(np.uint64) * _ONES) & _HIGH).astype(np.int64)


def cut_texts(texts: list[bytes], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number n of units of each text, and the bytes after which it is cut: behind as many
    units as its two draws leave modulo n + 1, the smaller first."""
    padded = b"".join([t + bytes(8 - len(t) % 8) for t in texts])  # a zero at least keeps texts apart
    marks = unit_ends(np.frombuffer(padded, "<u8"))
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])
    sizes = np.array([len(t) for t in texts], np.int64)
    last = np.cumsum(sizes // 8 + 1)
    first = last - sizes // 8 - 1
    n = before[last] - before[first] - (8 - sizes % 8)
    units = np.sort(draws % (n + 1)[:, None], axis=1)
    wanted = before[first][:, None] + units
    word = np.searchsorted(before, np.maximum(wanted, 1)) - 1
    at = 8 * (word - first[:, None]) + select_mark(marks[word], wanted - before[word]) + 1
    return n, np.where(units > 0, at, 0)


def parts_column(text: Column, first: Column, second: Column) -> Column:
    """``n_units``, ``prefix``, ``middle`` and ``suffix`` of a text that is cut behind
    ``first`` and ``second`` modulo its units plus one. A null text counts as empty."""
    @F.arrow_udf("struct<n_units: bigint, prefix: string, middle: string, suffix: string>")
    def parts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, one, two in batches:
            done = 0
            for some in slices(texts):
                own = list(utf8(some))
                draws = np.stack([c.slice(done, len(own)).to_numpy() for c in (one, two)], axis=1)
                done += len(own)
                n, cuts = cut_texts(own, draws)
                pieces = zip(*[(t[:a], t[a:b], t[b:]) for t, (a, b) in zip(own, cuts.tolist())])
                yield pa.StructArray.from_arrays(
                    [pa.array(n), *[pa.array(p, pa.binary()).cast(pa.string()) for p in pieces]],
                    ["n_units", "prefix", "middle", "suffix"])
        free_memory()

    return parts(text, first, second)


def draw(doc_id: Column, i: int, seed: int) -> Column:
    """The i-th of eight whole numbers below 2**32 that belong to a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with ``fim``, a struct of ``n_units``, ``form`` (``plain``,
    ``psm`` or ``spm``), ``prefix``, ``middle``, ``suffix`` and ``output``, the rearranged text.
    A column ``fim`` is replaced.

    Empty and null texts stay plain, and so do texts that contain one of the marks, which
    could not be told apart from ours. All draws come from doc_id, so rows that repeat it are
    cut alike; a missing one counts as empty.
    """
    doc_id, text, cut = F.col("doc_id"), F.coalesce("text", F.lit("")), free_name(docs.columns, "cut")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draw(doc_id, 2, seed) % 100 >= REARRANGED), "plain")
            .when(draw(doc_id, 3, seed) % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    c = F.col(cut)
    first, second = F.concat(F.lit(PREFIX), c.prefix), F.concat(F.lit(SUFFIX), c.suffix)
    last = F.concat(F.lit(MIDDLE), c.middle)
    output = F.when(form == "plain", text).when(form == "psm", F.concat(first, second, last)).otherwise(F.concat(second, first, last))
    fim = F.struct(c.n_units.alias("n_units"), form.alias("form"), c.prefix.alias("prefix"), c.middle.alias("middle"),
                   c.suffix.alias("suffix"), output.alias("output"))
    return docs.withColumn(cut, parts_column(text, draw(doc_id, 0, seed), draw(doc_id, 1, seed))).withColumn("fim", fim).drop(cut)


def restore(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    after = lambda mark: F.substring_index(output, mark, -1)
    before = lambda part, mark: F.substring_index(part, mark, 1)
    prefix = before(before(after(PREFIX), SUFFIX), MIDDLE)
    suffix = before(before(after(SUFFIX), PREFIX), MIDDLE)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, after(MIDDLE), suffix))
