"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Rows with equal texts form a group that stays in one shard. Differencing starts with one
partial partition per group and again and again joins the two of largest spread, the
fullest shard of one with the emptiest of the other, so that differences cancel out.

Each task does this for the groups it holds, which leaves one nearly even partial partition
per task. These, eight numbers for each task, are joined in the same way where the job is
submitted; the groups themselves never meet in one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import join_small, pinned
from shelfwise.operators.ranking import rank_within

_GROUP = ["text_hash", "text_crc32", "size"]


def difference(parts: list[list[int]]) -> np.ndarray:
    """Join partial partitions, each a list of as many sums, by largest differencing.

    Row i of the result says in which joint shard each sum of part i ends up.
    """
    k = len(parts[0]) if parts else 0
    heap = []
    for i, sums in enumerate(parts):
        order = sorted(range(k), key=lambda s: -sums[s])
        ranked = [sums[s] for s in order]
        heap.append((ranked[-1] - ranked[0], i, ranked, order))
    heapq.heapify(heap)
    joined, node = {}, len(parts)
    while len(heap) > 1:
        _, i, a, order_a = heapq.heappop(heap)
        _, j, b, order_b = heapq.heappop(heap)
        sums = [x + y for x, y in zip(a, reversed(b))]
        order = sorted(range(k), key=lambda s: -sums[s])
        joined[node] = (i, order_a), (j, order_b[::-1])
        ranked = [sums[s] for s in order]
        heapq.heappush(heap, (ranked[-1] - ranked[0], node, ranked, order))
        node += 1
    found = np.zeros((len(parts), k), np.int32)
    todo = [(heap[0][1], list(range(k)))] if heap else []
    while todo:  # from the last join down: which shard each sum of a node belongs to
        at, shard = todo.pop()
        if at < len(parts):
            found[at] = shard
            continue
        for child, order in joined[at]:
            own = [0] * k
            for place, s in enumerate(order):
                own[s] = shard[place]
            todo.append((child, own))
    return found


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus one; a null text counts as an empty
    one. ``slot`` numbers the rows of a shard from 0 in order of doc_id, nulls first.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    groups = rows.groupBy(*_GROUP).agg(F.sum("size").alias("weight"))

    def partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat(list(batches) or [pd.DataFrame()], ignore_index=True)
        if len(held):
            held = held.sort_values(_GROUP, ignore_index=True)
            places = difference([[w] + [0] * (shards - 1) for w in held["weight"].tolist()])
            yield held.assign(task=TaskContext.get().partitionId(), bin=places[:, 0])

    kinds = "text_hash long, text_crc32 long, size long, weight long, task int, bin int"
    placed = pinned(groups.mapInPandas(partition, kinds))
    sums: dict[int, list[int]] = {}
    for task, place, weight in placed.groupBy("task", "bin").agg(F.sum("weight")).collect():
        sums.setdefault(task, [0] * shards)[place] = weight
    tasks = sorted(sums)
    shard_of = difference([sums[t] for t in tasks]).tolist()
    final = docs.sparkSession.createDataFrame(
        [(t, b, s) for t, own in zip(tasks, shard_of) for b, s in enumerate(own)], "task int, bin int, shard int")
    where = join_small(placed, final, ["task", "bin"]).select(*_GROUP, "shard")
    numbered = rank_within(rows.join(where, _GROUP).drop("text_hash"), ["shard"], [("doc_id", "asc")], row_number="slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot").cast("long") - 1).alias("slot"))
