"""Quality rules from counts in the text and from how well a public vocabulary fits it.

A tokenizer trained on ordinary prose spells junk with more and other tokens than prose of
the same language. Each text gets three measures of this: characters per token, the share
of tokens that are single bytes for want of a better one, and the entropy of its tokens.
What is usual depends on language and length, so the bands come from the whole corpus: for
each language and each doubling of the token count, the median of a measure and the median
distance from it. Copies of a text count once there, or a text with many copies would narrow
the band around itself. A text further off than ``tolerance`` such distances (scaled to standard
deviations) is rejected, on the side where junk lies.

Plain counts reject texts with too few words or with too many words in repeated windows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_function
from shelfwise.llm.corpus import free_name, pinned
from shelfwise.llm.words import utf8, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.30
TOLERANCE = 5.0

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
_MEASURES = ["chars_per_token", "byte_share", "token_entropy"]

# Kinds of UTF-8 bytes: 0 continues a character, 1 white space, 2 symbol, 3 any other start.
_KIND = np.full(256, 3, np.uint8)
_KIND[0x80:0xC0] = 0
_KIND[list(b" \t\n\v\f\r")] = 1
_KIND[list(SYMBOLS)] = 2


def repeated_words(words: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of ``size`` words that occurs at least twice."""
    windows = window_hashes(words, size)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    if len(times) == len(windows):
        return 0
    starts = np.flatnonzero(times[which] > 1)
    depth = np.zeros(len(words) + 1, np.int64)
    depth[starts] += 1
    depth[starts + size] -= 1
    return int((np.cumsum(depth) > 0).sum())


def count_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    _, _, symbols, others = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=4).tolist()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    repeats = repeated_words(word_hashes(b" ".join(words) + b" ")) if len(words) > REPEAT_WINDOW else 0
    return len(words), symbols + others, symbols, len(lines) - len(set(lines)), repeats


@lru_cache(maxsize=2)
def _pieces(model: bytes):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    is_byte = np.array([processor.is_byte(i) for i in range(processor.get_piece_size())])
    return processor, is_byte


def measure_tokens(ids: np.ndarray, is_byte: np.ndarray, n_chars: int) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and entropy of the tokens in bits."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    _, times = np.unique(ids, return_counts=True)
    share = times / len(ids)
    return n_chars / len(ids), float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


def rating_column(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Counts and token measures of a text as a struct; a null text counts as empty.

    ``model_path`` names a sentencepiece model with byte fallback; its bytes, a few hundred
    kilobytes whatever the corpus, are broadcast.
    """
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    fields = [f"{c}: bigint" for c in _COUNTS] + [f"{c}: double" for c in _MEASURES]

    @text_function(f"struct<{', '.join(fields)}>")
    def rate(texts: pa.Array) -> pa.Array:
        processor, is_byte = _pieces(model.value)
        rows = []
        for text in utf8(texts):
            chars = text.decode()
            ids = np.array(processor.encode(chars, num_threads=1), np.int64)
            rows.append((*count_text(text), len(ids), *measure_tokens(ids, is_byte, len(chars))))
        columns = list(zip(*rows)) or [()] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64() if i < len(_COUNTS) else pa.float64()) for i, c in enumerate(columns)],
            _COUNTS + _MEASURES)

    return rate(text)


def judge(rated: DataFrame, rating: str, language: str, text_hash: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with a ``rating`` struct.

    Rows with the same ``text_hash`` are copies of one text. ``rated`` is read three times,
    so it should be pinned. Rows without a language form a
    group of their own. The bands table has one row per language and doubling of length.
    """
    r = F.col(rating)
    base_failed = (r.n_words < LEAST_WORDS) | (r.n_repeat_words * 100 > r.n_words * int(MOST_REPEATED * 100))
    group = {"_language": F.col(language), "_length": F.floor(F.log2(F.greatest(r.n_tokens, F.lit(1))))}
    usual = rated.where(~base_failed).groupBy(*[c.alias(n) for n, c in group.items()], F.col(text_hash).alias("_text")).agg(
        *[F.first(r[m]).alias(m) for m in _MEASURES])
    middle = usual.groupBy(*group).agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_mid") for m in _MEASURES])

    def joined(left: DataFrame, right: DataFrame, keys: dict[str, Column], how: str) -> DataFrame:
        right = right.withColumnsRenamed({n: f"{n}_of" for n in group})
        on = [key.eqNullSafe(F.col(f"{n}_of")) for n, key in keys.items()]
        return left.join(right, on, how).drop(*[f"{n}_of" for n in group])

    spread = joined(usual, middle, {n: F.col(n) for n in group}, "inner").groupBy(*group).agg(
        *[F.first(f"{m}_mid").alias(f"{m}_mid") for m in _MEASURES],
        *[(1.4826 * F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_mid")), 0.5, 1000)).alias(f"{m}_dev")
          for m in _MEASURES])
    bands = pinned(spread.select(*group, F.struct(*[c for c in spread.columns if c not in group]).alias("_band")))

    def off(measure: str, least: float) -> Column:
        """Distance from the middle in deviations, taken as ``least`` or more."""
        middle, deviation = F.col(f"_band.{measure}_mid"), F.col(f"_band.{measure}_dev")
        return (r[measure] - middle) / F.greatest(deviation, F.lit(0.01) * middle, F.lit(least))

    fits = ((F.abs(off("chars_per_token", 1e-9)) <= tolerance) & (off("byte_share", 0.02) <= tolerance)
            & (off("token_entropy", 1e-9) >= -tolerance))
    return joined(rated, bands, group, "left").withColumns({
        "base_failed": base_failed, "kept": ~base_failed & F.coalesce(fits, F.lit(True))}).drop("_band")


def keep_good(docs: DataFrame, model_path: str) -> DataFrame:
    """The documents that pass the rules, with their columns as they are."""
    rating, hashed = free_name(docs.columns, "rating"), free_name(docs.columns, "text_hash")
    plain = {c: free_name([*docs.columns, rating, hashed], f"own_{c}") for c in ("base_failed", "kept") if c in docs.columns}
    rated = pinned(docs.withColumns({rating: rating_column(docs.sparkSession, F.col("text"), model_path),
                                     hashed: F.xxhash64("text")}).withColumnsRenamed(plain))
    good = judge(rated, rating, "lang", hashed).where("kept")
    return good.drop("base_failed", "kept").withColumnsRenamed({v: k for k, v in plain.items()}).select(docs.columns)
