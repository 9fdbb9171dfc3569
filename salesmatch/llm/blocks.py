"""Counting keys over a whole corpus and bringing the counts back to the texts.

Documents are dealt into blocks of bounded size. Each block sends its distinct keys
(hashes of n-grams or fingerprints) once, grouped by key range; a range adds up what
all blocks sent and answers each block in the order of its keys. A key that fills a
third of the corpus costs one entry per block, and no list of keys reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.llm.tables import staged

BLOCK_BYTES = 8 << 20


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    return max(1, -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // block_bytes))


def packed(docs: DataFrame, block: Column) -> DataFrame:
    """``docs`` (whose last column is ``text``, as binary) with their ``block``, and the text compressed for its shuffles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            small = pa.array([press.compress(t.as_py() or b"") for t in batch.column(batch.num_columns - 1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], small], batch.schema.names)

    rows = docs.select(block.cast("long").alias("block"), *docs.columns)
    return rows.mapInArrow(run, rows.schema)


def texts(block: pa.Table) -> pa.Array:
    """The texts of a block's rows."""
    press = zstandard.ZstdDecompressor()
    return pa.array([press.decompress(t.as_py()) for t in block["text"]], pa.large_binary())


def corpus_counts(docs: DataFrame, n_blocks: int, count: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], name: str) -> DataFrame:
    """(block, range, totals, own_keys, own_total): the corpus-wide count of each key of each block.

    ``count`` gives a block's distinct keys, sorted, and their counts. ``totals`` follow the
    keys' order. ``own_keys`` and ``own_total`` add up over all rows to the number of
    distinct odd keys with a count and to the sum of their counts.
    """
    shift = np.uint64(32)

    def send(block: pa.Table) -> pa.Table:
        keys, counts = count(block)
        cuts = np.searchsorted(((keys >> shift) * np.uint64(n_blocks)) >> shift, np.arange(n_blocks + 1, dtype=np.uint64))
        ranges = np.flatnonzero(np.diff(cuts))
        offsets = pa.array(np.append(cuts[ranges], len(keys)), pa.int32())
        lists = lambda x: pa.ListArray.from_arrays(offsets, pa.array(x))
        number = np.full(len(ranges), block["block"][0].as_py())
        return pa.table({"block": number, "range": ranges, "keys": lists(keys.view(np.int64)), "counts": lists(counts.astype(np.int32))})

    def add(sent: pa.Table) -> pa.Table:
        keys = sent["keys"].combine_chunks()
        sizes = np.diff(keys.offsets.to_numpy())
        flat, where = np.unique(keys.flatten().to_numpy(), return_inverse=True)
        sums = np.bincount(where, sent["counts"].combine_chunks().flatten().to_numpy(), len(flat)).astype(np.int64)
        odd = sums[(flat & 1 == 1) & (sums > 0)]
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        first = np.arange(len(sizes)) == 0
        return pa.table(
            {
                "block": sent["block"],
                "range": sent["range"],
                "totals": pa.ListArray.from_arrays(offsets, pa.array(sums[where])),
                "own_keys": first * len(odd),
                "own_total": first * odd.sum(),
            }
        )

    sent = docs.groupBy("block").applyInArrow(send, "block long, range long, keys array<long>, counts array<int>")
    totals = sent.groupBy("range").applyInArrow(add, "block long, range long, totals array<long>, own_keys long, own_total long")
    return staged(totals, name)


def totals_of(answers: pa.Table) -> np.ndarray:
    """The totals of one block, in the order of its sorted keys."""
    answers = answers.sort_by("range")
    return np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in answers["totals"])])
