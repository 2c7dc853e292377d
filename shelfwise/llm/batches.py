"""Functions on text columns that hold only a few texts in memory.

A Python worker lives on after its task and serves later ones, whatever they do. So it gets
texts in slices, not ten thousand at once, and returns freed memory to the system at the end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: Texts are handled in slices of about this many bytes, or one longer text.
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, a few at a time: at most ``most_bytes`` together, but at least one."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    start = done = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield texts.slice(start, end - start)
        start, done = end, int(ends[end - 1])


def free_memory() -> None:
    """Return to the system what Arrow and, where it can, the C library keep for later use."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_function(kind: str) -> Callable:
    """Make a column function of type ``kind`` from one that turns an array of texts into an
    array of as many results."""
    def wrap(function: Callable[[pa.Array], pa.Array]):
        @F.arrow_udf(kind)
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from map(function, slices(texts))
            free_memory()

        return run

    return wrap
