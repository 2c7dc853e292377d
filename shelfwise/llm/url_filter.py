"""Blocking pages by URL: hand-written rules first, then a large list of URLs.

The list may be far larger than memory, and most pages are not on it. A blocked Bloom
filter, in which all bits of a URL lie in one 256-bit block, passes the few pages that may
be listed to an exact join; the others never take part in a shuffle. The filter has at most
``MOST_BLOCKS`` blocks (8 MB), whatever the list's length: with a longer list more pages
pass, and the join still decides.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import pinned

MOST_BLOCKS = 1 << 18
URLS_PER_BLOCK = 16
_WORDS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case;
    empty for a null URL or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.`` and path without slashes at its end: one form for the URLs of
    a page, whatever the scheme, query or fragment."""
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.net/en/``, whose host is ``host`` or a parent
    domain of it and whose path begins ``path``; null if none fits."""
    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), rule) for rule in longest_first], F.lit(None).cast("string"))


def _block(hashed: Column, n_blocks: int) -> Column:
    return F.pmod(hashed, F.lit(n_blocks)).cast("int")


def _bits(hashed: Column) -> list[Column]:
    """One bit in each 64-bit word of a block, chosen by six bits of the hash each."""
    return [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {24 + 6 * i}) & 63 as int))") for i in range(_WORDS)]


def bloom_column(listed: DataFrame, url: str, probe: Column) -> Column:
    """Whether ``probe`` may be among the values of ``listed[url]``; never false for one
    that is."""
    n_blocks = 1
    while n_blocks < MOST_BLOCKS and n_blocks * URLS_PER_BLOCK < listed.count():
        n_blocks *= 2
    hashed = listed.select(F.xxhash64(url).alias("h"))
    set_bits = hashed.select(_block(F.col("h"), n_blocks).alias("block"), *[
        b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("h")))])
    rows = set_bits.groupBy("block").agg(*[F.bit_or(f"w{i}") for i in range(_WORDS)]).collect()
    table = np.zeros((n_blocks, _WORDS), np.int64)
    for row in rows:
        table[row[0]] = row[1:]
    shared = listed.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    @F.arrow_udf("boolean")
    def may_hold(hashes: pa.Array) -> pa.Array:
        signed = hashes.to_numpy(zero_copy_only=False)
        blocks, h = shared.value[signed % len(shared.value)], signed.view(np.uint64)
        found = np.ones(len(h), bool)
        for i in range(_WORDS):
            found &= (blocks[:, i] >> (h >> np.uint64(24 + 6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)
        return pa.array(found)

    return may_hold(F.xxhash64(probe))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``listed`` has a column ``url`` of URLs to block, ``rules`` maps rules to ``allow`` or
    ``block``. The longest fitting rule decides; without one, a page is blocked if the list
    has its canonical URL. Null and malformed URLs are never listed.
    """
    listed = pinned(listed.select(canonical(F.col("url")).alias("listed")).where("listed <> ''").distinct())
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                          canonical(F.col("url")).alias("canonical"))
    # Hashing reads the URL alone, so the filter is asked for every page before any shuffle.
    asked = judged.withColumn("possible", bloom_column(listed, "listed", F.col("canonical")) & F.col("rule").isNull())
    verdict = reduce(lambda otherwise, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(otherwise),
                     rules, F.when(F.col("listed").isNotNull(), "block").otherwise("allow"))
    sure = asked.where("NOT possible").withColumn("listed", F.lit(None).cast("string"))
    checked = asked.where("possible").join(listed, F.col("canonical") == F.col("listed"), "left")
    return sure.unionByName(checked).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
