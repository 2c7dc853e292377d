"""Exact byte-level BPE by dynamic programming over prefixes.

Applying merge rules one by one rescans a word after every merge. Here each prefix of a
word gets its last token at once. An Aho-Corasick automaton over the vocabulary finds the
longest token that ends at a position; the others are suffixes of it. Exactly one of them may
follow the last token of the prefix before it: the one whose boundary no merge rule ever
crosses (``_Merges.first_crossing``). Back pointers from the end of the word then give the ids
that the merge rules would give. Prefixes that no back pointer can reach are left out.

Texts are cut at special tokens first, then into words by the tokenizer's split pattern;
merges never cross words, so every word is encoded once and kept in a bounded cache.
The vocabulary travels to the executors as a broadcast of the tokenizer's JSON file, whose
size does not depend on the corpus.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import free_memory, slices
from shelfwise.llm.corpus import free_name

#: The split pattern of byte-level BPE vocabularies of this family.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bounds of the caches in each Python worker; a full cache starts afresh.
CACHED_WORDS = 150_000
CACHED_CHUNKS = 500_000
#: Longer words have their prefixes solved in order, which keeps the recursion shallow.
LONG_WORD = 200
COMPARED_PAIRS = 200_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file: itself
    where printable, else the next free character from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in shown}
    for b in range(256):
        if b not in letters:
            letters[b] = chr(256 + len(letters) - len(shown))
    return [letters[b] for b in range(256)]


class _Merges:
    """Merge ranks, and for each token the pieces along its left and right edge."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.made_by = {}
        for i, (a, b) in enumerate(merges):
            self.made_by.setdefault(a + b, (i, a, b))
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Pieces at one edge of a token (1: left, 2: right) from the single byte up, each
        with the rank of the merge that absorbs it."""
        if (token, side) not in self.edges:
            pieces, piece, absorbed = [], token, math.inf
            while True:
                pieces.append((piece, absorbed))
                if len(piece) == 1:
                    break
                absorbed, piece = self.made_by[piece][0], self.made_by[piece][side]
            self.edges[token, side] = pieces[::-1]
        return self.edges[token, side]

    def first_crossing(self, a: str, b: str) -> tuple[str, str] | None:
        """The first merge across the boundary of ``a + b``, or None if there is none."""
        left, right, i, j = self.edge(a, 2), self.edge(b, 1), 0, 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            across = self.rank.get((x, y), math.inf)
            if across < x_until and across <= y_until and across < math.inf:
                return x, y  # of equal ranks, the leftmost pair merges first
            if x_until == y_until == math.inf:
                return None
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def reachable(self) -> set[str]:
        """Tokens that the merge rules can produce from their own bytes."""
        found = set()
        for token, (_, a, b) in self.made_by.items():  # in order of rank: parts come first
            if all(len(x) == 1 or x in found for x in (a, b)) and self.first_crossing(a, b) == (a, b):
                found.add(token)
        return found


#: White space before more of it or at the end of a text, where words need a closer look.
white_run = re.compile(r"\s(?!\S)").search


class _Recent(dict):
    """A bounded cache that fills itself with ``make(key)``. When it is full, the entries
    become the older half, from which those still in use come back; frequent keys stay."""

    def __init__(self, make, most: int):
        self.make, self.most, self.older = make, most // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class BytePairEncoder:
    """Encodes and decodes texts with the vocabulary and merge rules of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        import regex

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = _Merges(pairs)
        #: The packed ids of a word.
        self.words = _Recent(self.encode_word, CACHED_WORDS)
        #: The packed ids of what follows a single space, up to the next one.
        self.spaced = _Recent(self.encode_spaced, CACHED_CHUNKS)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_words = regex.compile(WORDS).findall
        self.split_special = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")"
        ).split if self.special else lambda text: [text]
        self.automaton = ahocorasick.Automaton()
        letters = _byte_letters()
        self.letters = dict(enumerate(letters))
        self.packed = {t: np.int32(self.ids[t]).tobytes()
                       for t in {*letters, *self.merges.reachable()} & self.ids.keys()}
        #: Whether the merge rules leave two tokens side by side as they are.
        self.apart = _Recent(lambda pair: self.merges.first_crossing(*pair) is None, COMPARED_PAIRS)
        for token in self.packed:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        #: The longest token that is a proper suffix of a token.
        self.shorter = {t: next(t[i:] for i in range(1, len(t)) if t[i:] in self.packed)
                        for t in self.packed if len(t) > 1}
        byte_of = {c: b for b, c in enumerate(letters)}
        bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in self.ids.items() if all(c in byte_of for c in t)}
        bytes_of |= {i: s.encode() for s, i in self.special.items()}
        #: The bytes of every id, in the order of ids.
        self.bytes_of = pa.array([bytes_of.get(i) for i in range(max(bytes_of) + 1)], pa.binary())

    def encode_spaced(self, rest: str) -> bytes:
        """The ids of a space and what follows it; most often one word and a stop."""
        if rest.isalpha():
            return self.encode_word(" " + rest)
        if rest[:-1].isalpha() and rest[-1] in ",.":
            return self.spaced[rest[:-1]] + self.words[rest[-1]]
        return b"".join([self.words[w] for w in self.split_words(" " + rest)])

    def encode_word(self, word: str) -> bytes:
        """The ids of a word, as the bytes of an int32 array."""
        spelled = word.encode().decode("latin-1").translate(self.letters)
        if spelled in self.packed:
            return self.packed[spelled]
        # Matches of one end come longest first, so read backwards the longest one stays.
        longest = dict([*self.automaton.iter(spelled)][::-1])
        last: dict[int, str] = {}
        end = len(spelled) - 1
        if end > LONG_WORD:
            for i in range(end):
                self.last_token(i, longest, last)
        self.last_token(end, longest, last)
        found = []
        while end >= 0:
            found.append(self.packed[last[end]])
            end -= len(last[end])
        return b"".join(found[::-1])

    def last_token(self, end: int, longest: dict[int, str], last: dict[int, str]) -> str:
        """The last token of the prefix that ends at ``end``, also kept in ``last``."""
        token = longest[end]
        while (before := end - len(token)) >= 0:
            previous = last.get(before) or self.last_token(before, longest, last)
            if self.apart[previous, token]:
                break
            token = self.shorter[token]
        last[end] = token
        return token

    def encode(self, text: str) -> bytes:
        """The ids of a text, as the bytes of an int32 array."""
        parts = []
        for part in self.split_special(text):
            if part in self.special:
                parts.append(np.int32(self.special[part]).tobytes())
            elif white_run(part):
                parts += [self.words[w] for w in self.split_words(part)]
            else:  # each space starts a new word and each line break is one, whatever surrounds them
                for i, line in enumerate(part.split("\n")):
                    first, *rest = line.split(" ")
                    parts += [self.words[w] for w in (["\n"] if i else []) + self.split_words(first)]
                    parts += [self.spaced[x] for x in rest]
        return b"".join(parts)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        packed = [self.encode(t.as_py() or "") for t in texts]
        offsets = np.zeros(len(packed) + 1, np.int32)
        np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become U+FFFD, a null list
        an empty text."""
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(ids.value_lengths().fill_null(0), out=ends[1:])
        pieces = self.bytes_of.take(ids.flatten())
        if not len(pieces):
            return pa.array([""] * len(ids), pa.string())
        _, starts, data = pieces.buffers()  # the pieces lie one after the other already
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [
            None, pa.py_buffer(np.frombuffer(starts, np.int32)[ends]), data])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.as_py().decode("utf-8", "replace") for t in joined], pa.string())


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> BytePairEncoder:
    return BytePairEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer's JSON file, read where the job is submitted."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_column(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """A text column's ``token_ids`` and ``decoded_text``, the text read back from them, as
    a struct; a null text has no ids."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("struct<token_ids: array<int>, decoded_text: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for texts in batches:
            for part in slices(texts):
                ids = encoder.encode_all(part)
                yield pa.StructArray.from_arrays([ids, encoder.decode_all(ids)], ["token_ids", "decoded_text"])
        free_memory()

    return encoded(text)


def decode_column(spark: SparkSession, ids: Column, tokenizer_json: str) -> Column:
    """The text that a column of token ids stands for, see ``BytePairEncoder.decode_all``."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        return _encoder(shared.value).decode_all(arrays)

    return texts(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every row of ``docs`` with ``token_ids`` and ``decoded_text``, the text read back
    from those ids. Columns of these names are replaced; null texts count as empty."""
    encoded = free_name(docs.columns, "encoded")
    whole = docs.withColumn(encoded, encode_column(docs.sparkSession, F.col("text"), read_tokenizer(tokenizer_path)))
    return whole.withColumns({c: F.col(encoded)[c] for c in ("token_ids", "decoded_text")}).drop(encoded)
