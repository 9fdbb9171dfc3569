"""Benchmark decontamination: find benchmark items inside documents, small edits allowed.

Distances count inserted, deleted and replaced words. A CGK random walk (a word is
copied, and a shared random bit per step and word says whether to move on) turns
edit distance into Hamming distance between strings of equal length; sampling a few
positions of several such strings makes near items collide in a hash table. Windows
of an item's size meet the item there, and an exact edit distance to the text around
the window confirms a hit: an edited item may be longer or shorter than the original.
Windows are taken only where a document holds enough of the item's three-word runs,
which every window within the allowed distance must (each edit breaks three at most).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.licenses import split_words
from salesmatch.llm.tables import table

RUN = 3
#: Items under this many words must occur unchanged.
SHORT_ITEM = 8
#: Most words of benchmark items that one pass over the documents holds in memory.
PASS_WORDS = 2_000_000

SCHEMA = "item_id long, first_word long, n_item_words long, edits long"


def nearest_part(item: Sequence[int], text: Sequence[int], most: int) -> tuple[int, int] | None:
    """(word edit distance, start) of the part of ``text`` nearest to ``item``, the first of equals.

    None when every part is more than ``most`` edits away.
    """
    edit = len(text) + 1  # a cell holds edits * edit + start, so the least is the nearest and then the first
    row = list(range(edit))
    for x in item:
        before = row[0]
        left = row[0] = before + edit
        for j, y in enumerate(text, 1):
            above = row[j]
            best = before if x == y else before + edit
            if above + edit < best:
                best = above + edit
            if left + edit < best:
                best = left + edit
            before, left = above, best
            row[j] = best
        if min(row) >= (most + 1) * edit:
            return None
    return divmod(min(row), edit)


class WalkHashes:
    """Bit-sampled CGK walks: ``repeats`` hashes, of which near sequences share at least one with the target recall.

    The walk over n words takes 3 n steps. Its strings differ in about ``drift``
    positions per edit, so one hash of ``sample`` positions collides with chance
    (1 - drift * edits / steps) ** sample, and the repeats make up for the rest.
    """

    def __init__(self, edit_share: float, recall: float, sample: int = 3, drift: float = 6.0, seed: int = 17):
        each = max(0.02, 1 - drift * edit_share / 3) ** sample
        self.repeats = math.ceil(math.log(1 - recall) / math.log(1 - each))
        self.sample, self.seed = sample, seed

    def __call__(self, words: Sequence[int], size: int) -> list[int]:
        """Hashes of ``words`` for items of ``size`` words; a walk past the end reads a blank."""
        steps = 3 * size
        rng = np.random.default_rng([self.seed, size])
        picks = np.sort(rng.integers(0, steps, (self.repeats, self.sample)), axis=1)
        salts = rng.integers(1, 2**31, (self.repeats, steps), dtype=np.int64)
        text = np.append(np.asarray(words, np.int64), -1)
        at = np.zeros(self.repeats, np.int64)
        walked = np.empty((self.repeats, steps), np.int64)
        for step in range(int(picks.max()) + 1):
            word = text[at]
            walked[:, step] = word
            move = (((word + 2) * 0x9E3779B1 ^ salts[:, step]) * 0x85EBCA6B >> 17) & 1
            at = np.minimum(at + move, len(text) - 1)
        rows = np.arange(self.repeats)[:, None]
        return [hash((n, *x)) for n, x in enumerate(walked[rows, picks].tolist())]


class ItemFinder:
    """Finds items in one text at a time."""

    def __init__(self, items: Sequence[tuple[int, list[bytes]]], edit_share: float, recall: float):
        self.hashes = WalkHashes(edit_share, recall)
        self.ids: dict[bytes, int] = {}
        self.items, self.runs, self.table = [], defaultdict(list), defaultdict(set)
        for item_id, words in items:
            coded = [self.ids.setdefault(w, len(self.ids)) for w in words]
            size, number = len(coded), len(self.items)
            edits = int(edit_share * size) if size >= SHORT_ITEM else 0
            run = min(RUN, size)
            self.items.append((item_id, coded, edits, size + 1 - run * (edits + 1)))
            for at in range(size + 1 - run):
                self.runs[tuple(coded[at : at + run])].append((number, at))
            for key in self.hashes(coded, size):
                self.table[size, key].add(number)
        self.lengths = sorted({len(run) for run in self.runs})

    def windows(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, start) where a window of the item's size holds enough of its runs."""
        starts = defaultdict(list)
        for n in self.lengths:
            known = ids[: len(ids) + 1 - n] >= 0
            for i in range(1, n):
                known = known & (ids[i : len(ids) + 1 - n + i] >= 0)
            for at in np.flatnonzero(known).tolist():
                for number, place in self.runs.get(tuple(ids[at : at + n].tolist()), ()):
                    starts[number].append(at - place)
        for number, found in starts.items():
            _, _, edits, least = self.items[number]
            if len(found) < least:
                continue
            found.sort()
            low = 0
            counts: dict[int, int] = {}
            for high, start in enumerate(found):
                while start - found[low] > edits:
                    low += 1
                if high - low + 1 >= least:
                    for s in found[low : high + 1]:
                        counts[s] = counts.get(s, 0) + 1
            yield from ((number, s) for s in sorted(counts))

    def find(self, text: bytes | None) -> list[tuple[int, int, int, int]]:
        """(item_id, first word, item words, edits) of the nearest part of the text for each item found."""
        known = self.ids.get
        ids = np.array([known(w, -1) for w in split_words(text or b"")], np.int64)
        best: dict[int, tuple[int, int]] = {}
        for number, start in self.windows(ids):
            _, coded, edits, _ = self.items[number]
            size = len(coded)
            if best.get(number, (edits + 1,))[0] == 0:
                continue
            window = ids[max(0, start) : max(0, start) + size].tolist()
            if any(number in self.table.get((size, key), ()) for key in self.hashes(window, size)):
                low = max(0, start - edits)
                near = nearest_part(coded, ids[low : start + size + edits].tolist(), edits)
                if near:
                    near = near[0], low + near[1]
                    best[number] = min(best.get(number, near), near)
        return [(self.items[n][0], start, len(self.items[n][1]), distance) for n, (distance, start) in sorted(best.items())]


def _passes(benchmark: DataFrame, item_id: str, text: str, most_words: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items in groups of at most ``most_words`` words (or one longer item)."""
    group, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("long"), F.col(text).cast("binary")).toLocalIterator():
        words = split_words(bytes(row[1] or b""))
        if not words:
            continue
        if group and size + len(words) > most_words:
            yield group
            group, size = [], 0
        group.append((row[0], words))
        size += len(words)
    yield group


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_share: float = 0.15,
    recall: float = 0.99,
) -> DataFrame:
    """One row per document and benchmark item found in it, whole texts searched.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_item_words`` and
    ``edits``. An item matches when at most ``edit_share`` of its words were
    edited; items under :data:`SHORT_ITEM` words must occur unchanged. An unchanged
    item is always found. Null and empty texts and items match nothing, repeated
    rows are searched alike, and a null ``doc_id`` stays null. A benchmark of any
    size works: each pass over the documents takes :data:`PASS_WORDS` words of it.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def search(items: list[tuple[int, list[bytes]]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items, edit_share, recall)
            for batch in batches:
                found = [(row, *hit) for row, t in enumerate(batch.column(1)) for hit in finder.find(t.as_py())]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 5
                ids = batch.column(0).take(columns[0])
                yield pa.RecordBatch.from_arrays([ids, *columns[1:]], ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))])

        return source.mapInArrow(run, f"doc_id {id_type}, {SCHEMA}")

    found = None
    for items in _passes(benchmark, item_id, item_text, PASS_WORDS):
        found = search(items) if found is None else found.unionAll(search(items))
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its place."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
