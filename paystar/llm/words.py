"""Word, shingle and MinHash arithmetic over whole Arrow batches of text.

The functions here run inside Spark tasks.  They work on the UTF-8 buffer that
Arrow hands over, a slice of about a quarter megabyte at a time, so memory does
not follow the batch size and no Python object is made per word.

A word is a run of ASCII letters, digits and non-ASCII bytes; everything else
separates words.  Text is lower-cased first, so ``And,`` and ``and`` are one
word.  A word's hash is a polynomial over its bytes taken
from one running sum over the slice.  Hashes depend on nothing but the text, so
any executor gives the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 18
BATCH_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xCA9B0C7EBA1DA115)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


class _Powers:
    """Powers of the base and of its inverse, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def bound_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold BATCH_ROWS rows in this session, unless it names a number itself.

    Spark's default of 10,000 rows suits numbers; of long texts that many take
    hundreds of megabytes outside the heap of an executor.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(BATCH_ROWS))


def text_slices(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about SLICE_BYTES, in lower case unless told otherwise.

    Yields (first row, end row, bytes, offsets of each row in them).  A row is
    never cut: one longer than a slice comes alone.  Null rows are empty.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        part = pc.fill_null(texts.slice(row, end - row), "")
        part = pc.utf8_lower(part) if lower else part
        width = np.int64 if pa.types.is_large_string(part.type) else np.int32
        _, offsets, data = part.buffers()
        at = np.frombuffer(offsets, width)[part.offset:part.offset + len(part) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        yield row, end, raw[at[0]:at[-1]], at - at[0]
        row = end


def word_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word of a slice; no word reaches over two rows."""
    inside = _WORD_BYTES[raw]
    full = at[:-1] < at[1:]
    first, last = at[:-1][full], at[1:][full] - 1
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[first] = inside[first]
    ends[:-1] &= ~inside[1:]
    ends[last] = inside[last]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_hashes(raw: np.ndarray, at: np.ndarray, lead: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slice; returns the hashes and each row's offsets in them.

    With ``lead`` only the first so many bytes of each word count, so words of
    one stem share a hash.
    """
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    s, e = word_spans(raw, at)
    if lead:
        e = np.minimum(e, s + lead - 1)
    up, down = _POWERS.upto(n)
    total = np.cumsum(_BYTE_VALUES[raw] * up)
    sums = total[e]
    sums[s > 0] -= total[s[s > 0] - 1]
    return mix(sums * down[s]), np.searchsorted(s, at)


def byte_run_hashes(raw: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function (starts, lengths) that hashes runs of bytes of a slice, each in constant time."""
    return run_hashes(_BYTE_VALUES[raw])


def run_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """The same for runs of any 64-bit values."""
    up, down = _POWERS.upto(len(values))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up)))
    return lambda starts, lengths: (total[starts + lengths] - total[starts]) * down[starts]


def shingle_hashes(words: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` words; a row of fewer words (but one) has them all as one shingle."""
    counts = np.diff(at)
    sizes = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    if not len(words):
        return np.zeros(0, np.uint64), offsets
    keep = np.arange(offsets[-1]) + np.repeat(at[:-1] - offsets[:-1], sizes)
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    factors = _POWERS.upto(n + 1)[0]
    out = np.zeros(len(keep), np.uint64)
    for k in range(n):
        out += padded[keep + k] * factors[k + 1]
    for row in np.flatnonzero((counts > 0) & (counts < n)):
        own = words[at[row]:at[row + 1]]
        out[offsets[row]] = (own * factors[1:len(own) + 1]).sum(dtype=np.uint64)
    return mix(out), offsets


def minhashes(shingles: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """``k`` 32-bit MinHash values for each row; rows without shingles get the largest value."""
    out = np.full((len(at) - 1, k), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(at[:-1] < at[1:])
    if len(full):
        factors = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        low = shingles.astype(np.uint32)
        for i, f in enumerate(factors):
            mixed = (values ^ np.uint32(f >> np.uint64(32))) * np.uint32(f & np.uint64(0xFFFFFFFF)) + low
            out[full, i] = np.minimum.reduceat(mixed * np.uint32(0x85EBCA6B | 1) ^ mixed >> np.uint32(15), at[:-1][full])
    return out
