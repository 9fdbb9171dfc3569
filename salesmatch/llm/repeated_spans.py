"""Removing long passages that occur earlier in the corpus, with suffix arrays.

Every window of ``length`` bytes has a fingerprint: the smallest hash of the substrings
of half its length. Equal windows have equal fingerprints, and neighbouring windows
mostly share one, so a text splits into runs of windows with one fingerprint. Ordinary
phrases are shorter than half a window, so they bring no texts together, however many
the corpus holds. Runs whose fingerprint occurs once in the corpus cannot repeat. The
others meet by fingerprint; a suffix array over their text sorts equal windows next to
each other, and all but the earliest window of each group of equal ones are removed.
Where too many different runs share a fingerprint, as at the edges of a passage that
many documents hold, their windows meet one by one instead, each by its own hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.blocks import block_count, corpus_counts, packed, texts, totals_of
from salesmatch.llm.tables import staged, table
from salesmatch.llm.tokens import pieces, running_hash, span_hash

#: Bytes of the shortest passages that can be removed.
SHORTEST = 40
#: Bytes of text, about, that one suffix array sorts.
CELL_BYTES = 2 << 20
#: Different runs with one fingerprint that are compared together; larger groups are split by window.
MOST_RUNS = 8192

RUNS = "block long, row long, doc_id long, start long, n long, value long, periodic boolean, many boolean, run binary"


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``text`` by their first ``depth`` values, in two stages.

    Suffixes smaller than their successor are sorted directly. Scanning the order from
    the front then places each larger one: when its successor comes up, it is the next
    of the suffixes that start with its first value.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix compares with its successor as the first unequal pair of neighbours does.
    unequal = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    rises = np.append(text[unequal[:-1]] < text[unequal[:-1] + 1], False)
    smaller = rises[np.searchsorted(unequal, np.arange(n))]
    windows = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(np.ascontiguousarray(windows[direct]).view(f"S{depth}").ravel(), kind="stable")]

    sizes = np.bincount(text, minlength=256)
    starts = np.cumsum(sizes) - sizes
    n_direct = np.bincount(text[direct], minlength=256)
    order = np.full(n, -1, np.int64)
    at = np.arange(len(direct)) - np.repeat(np.cumsum(n_direct) - n_direct, n_direct)
    order[(starts + sizes - n_direct)[text[direct]] + at] = direct

    placed, front, values, induced = order.tolist(), starts.tolist(), text.tobytes(), (~smaller).tobytes()
    last = values[n - 1]
    placed[front[last]] = n - 1
    front[last] += 1
    for i in range(n):
        before = placed[i] - 1
        if before >= 0 and induced[before]:
            value = values[before]
            placed[front[value]] = before
            front[value] += 1
    return np.array(placed, np.int64)


def later_windows(contexts: list[bytes], places: Sequence, length: int) -> list[np.ndarray]:
    """Per context, a mark for each window that equals a window at an earlier place.

    A place is sortable; a window's place is that of its context and then its offset.
    """
    order = sorted(range(len(contexts)), key=places.__getitem__)
    text = np.concatenate([np.append(np.frombuffer(contexts[i], np.uint8) + np.uint8(1), np.uint8(0)) for i in order])
    ends = np.cumsum([len(contexts[i]) + 1 for i in order])
    suffixes = suffix_array(text, length)
    suffixes = suffixes[ends[np.searchsorted(ends, suffixes, side="right")] - 1 - suffixes >= length]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    same = np.zeros(len(suffixes), bool)  # has a common prefix of the whole length with the one before
    for a in range(1, len(suffixes), 1 << 17):
        b = min(len(suffixes), a + (1 << 17))
        same[a:b] = (windows[suffixes[a:b]] == windows[suffixes[a - 1 : b - 1]]).all(axis=1)
    first = np.minimum.reduceat(suffixes, np.flatnonzero(~same)) if len(suffixes) else suffixes
    later = np.zeros(len(text), bool)
    later[suffixes] = suffixes != first[np.cumsum(~same) - 1]
    marks = [np.zeros(0, bool)] * len(contexts)
    for i, end in zip(order, ends):
        marks[i] = later[end - 1 - len(contexts[i]) : end - length]
    return marks


def windows_of(runs: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text of all runs, and per window its place there, run, offset in the run and hash."""
    text = np.frombuffer(b"".join(runs), np.uint8)
    sizes = np.array([len(t) for t in runs], np.int64)
    n = sizes - length + 1
    run = np.repeat(np.arange(len(runs)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(sizes) - sizes)[run] + offset
    return text, at, run, offset, span_hash(running_hash(text), at, at + length)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(block: pa.Table, length: int) -> list[tuple[np.ndarray, ...]]:
    """(row, first window, windows, fingerprint, digest, periodic) of all runs of a block, in row order."""
    found, gram = [], length // 2
    for first, text, offsets in pieces(texts(block)):
        if len(text) < length:
            continue
        sums = running_hash(text)
        at = np.arange(len(text) - gram + 1)
        grams = span_hash(sums, at, at + gram)
        least = _sliding_min(grams, length - gram + 1)
        lengths = np.diff(offsets)
        inside = np.zeros(len(text) + 1, np.int64)
        long = lengths >= length
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, (offsets[1:] - length + 1)[long], -1)
        windows = np.flatnonzero(np.cumsum(inside)[: len(least)])
        if not len(windows):
            continue
        value = least[windows]
        new = np.append(True, (value[1:] != value[:-1]) | (windows[1:] != windows[:-1] + 1))
        row = np.searchsorted(offsets, windows, side="right") - 1
        new[1:] |= row[1:] != row[:-1]
        starts = np.flatnonzero(new)
        n = np.diff(np.append(starts, len(windows)))
        start, own = windows[starts], row[starts]
        spread = n + length - gram
        inner = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread) + np.repeat(start, spread)
        hits = np.add.reduceat((grams[inner] == np.repeat(value[starts], spread)).astype(np.int64), np.cumsum(spread) - spread)
        found.append((own + first, start - offsets[own], n, value[starts], span_hash(sums, start, start + n + length - 1), hits > 1))
    empty = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    return [np.concatenate(x) for x in zip(empty, *found)]


def _ordered(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _cells(runs: DataFrame) -> int:
    return max(1, -(-(runs.agg(F.sum(F.octet_length("run"))).first()[0] or 0) // CELL_BYTES))


def split_groups(runs: DataFrame, n_blocks: int, length: int, most: int) -> DataFrame:
    """``runs`` with at most ``most`` different texts for one ``value``, whatever the corpus repeats.

    Rows marked ``many`` may belong to larger groups. Equal ones meet by their text, and
    all but the first lose it: they repeat as a whole. Groups that are still too large
    become single windows whose value is their own hash. Windows that occur once are
    left out, and a block sends each of the others once.
    """
    if runs.where("many").isEmpty():
        return runs

    def earliest(same: pa.Table) -> pa.Table:
        same = same.sort_by([(c, "ascending") for c in ("doc_id", "block", "row", "start")])
        seen: set[bytes] = set()
        left = [None if t in seen else seen.add(t) or t for t in same["run"].to_pylist()]
        return same.set_column(same.schema.get_field_index("run"), "run", pa.array(left, pa.binary()))

    def count(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(windows_of(runs["run"].to_pylist(), length)[-1], return_counts=True)

    def split(runs: pa.Table, answers: pa.Table) -> pa.Table:
        runs = runs.sort_by([("row", "ascending"), ("start", "ascending")])
        text, at, run, offset, value = windows_of(runs["run"].to_pylist(), length)
        _, first, where = np.unique(value, return_index=True, return_inverse=True)
        shared = np.flatnonzero(totals_of(answers)[where] > 1)
        first = first[where][shared]
        at, run, offset, value, earlier = at[shared], run[shared], offset[shared], value[shared], at[first]
        carries = at == earlier
        windows = np.lib.stride_tricks.sliding_window_view(text, length) if len(text) else text
        for a in range(0, len(at), 1 << 17):
            part = slice(a, a + (1 << 17))
            carries[part] |= (windows[at[part]] != windows[earlier[part]]).any(axis=1)
        # Neighbouring windows that the block holds earlier make one row without text.
        new = np.ones(len(at), bool)
        new[1:] = carries[1:] | carries[:-1] | (run[1:] != run[:-1]) | (offset[1:] != offset[:-1] + 1)
        starts = np.flatnonzero(new)
        whole = text.tobytes()
        found = runs.select(["block", "row", "doc_id", "start"]).take(run[starts])
        return pa.table(
            {
                "block": found["block"],
                "row": found["row"],
                "doc_id": found["doc_id"],
                "start": found["start"].to_numpy() + offset[starts],
                "n": np.diff(np.append(starts, len(at))),
                "value": value[starts].view(np.int64),
                "periodic": np.zeros(len(starts), bool),
                "many": np.ones(len(starts), bool),
                "run": pa.array([whole[i : i + length] if c else None for i, c in zip(at[starts].tolist(), carries[starts].tolist())], pa.binary()),
            }
        )

    many = runs.where("many and run is not null")
    met = staged(many.groupBy(F.pmod(F.xxhash64("run"), F.lit(_cells(many)))).applyInArrow(earliest, RUNS), "different_runs")
    different = met.where("run is not null")
    large = staged(different.groupBy("value").count().where(F.col("count") > most).select("value"), "large_groups")
    too_many = different.join(large, "value", "left_semi").select(runs.columns)
    answers = corpus_counts(too_many, n_blocks, count, "window_counts").groupBy("block")
    windows = staged(too_many.groupBy("block").cogroup(answers).applyInArrow(split, RUNS), "shared_windows")
    few = different.join(large, "value", "left_anti").select(runs.columns)
    return runs.where("not many or run is null").unionAll(met.where("run is null")).unionAll(few).unionAll(windows)


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100, whole_characters: bool = False
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row; ``kept`` is the text that stays, as bytes.

    A byte goes when it lies in a string of ``length`` bytes (at least 40) that also
    starts earlier: in a document with a smaller id, or further to the front of the
    same one. Strings are judged on the input and never cross documents. Null and empty
    texts stay empty, rows with a null id come last, and of repeated rows the first
    keeps its text. With ``whole_characters``, ``kept`` loses the characters that a cut
    left incomplete too; ``n_removed`` does not count them. ``doc_id`` must be a whole
    number or null; an empty table gives no rows.
    """
    if length < SHORTEST:
        raise ValueError(f"passages need {SHORTEST} bytes or more")
    n_blocks, most = block_count(docs, text), MOST_RUNS
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    blocks = packed(source, F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))

    def count(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, _, _, value, _, periodic = _runs(_ordered(block), length)
        keys, where = np.unique(value, return_inverse=True)
        return keys, np.bincount(where, 1 + periodic, len(keys))

    def meet(block: pa.Table, answers: pa.Table) -> pa.Table:
        """Runs that may repeat; of equal runs in the block only the first takes its text along."""
        block = _ordered(block)
        row, start, n, value, digest, periodic = _runs(block, length)
        keys, where = np.unique(value, return_inverse=True)
        totals = totals_of(answers)[where]
        often = np.flatnonzero(totals > 1)
        _, first = np.unique(digest[often], return_index=True)
        carries = np.zeros(len(often), bool)
        carries[first] = True
        whole, ids = texts(block), block["doc_id"].to_pylist()
        own, last, run_texts = None, -1, []
        for k, carry in zip(often.tolist(), carries.tolist()):
            if row[k] != last:
                last, own = row[k], whole[int(row[k])].as_py()
            run_texts.append(own[start[k] : start[k] + n[k] + length - 1] if carry else None)
        number = block["block"][0].as_py() if block.num_rows else 0
        return pa.table(
            {
                "block": np.full(len(often), number),
                "row": row[often],
                "doc_id": pa.array([ids[r] for r in row[often]], pa.int64()),
                "start": start[often],
                "n": n[often],
                "value": value[often].view(np.int64),
                "periodic": pa.array(periodic[often]),
                "many": pa.array(totals[often] > most),
                "run": pa.array(run_texts, pa.binary()),
            }
        )

    def compare(runs: pa.Table) -> pa.Table:
        """Spans (block, row, start, end) of windows that occur earlier."""
        block, row, start, n, value, periodic = (runs[c].to_numpy() for c in ("block", "row", "start", "n", "value", "periodic"))
        order = np.lexsort((start, row, block, runs["doc_id"].fill_null(0).to_numpy(), runs["doc_id"].is_null().to_numpy()))
        texts_of = runs["run"].combine_chunks()
        text = texts_of.dictionary_encode().indices.to_numpy().astype(np.int64)
        values, value = np.unique(value, return_inverse=True)
        _, first = np.unique((text * len(values) + value)[order], return_index=True)
        first = order[np.sort(first)]

        # Equal runs repeat as a whole; different ones with one fingerprint may share some windows.
        equal = np.ones(len(order), bool)
        equal[first] = False
        equal = np.flatnonzero(equal)
        spans = [np.stack([block[equal], row[equal], start[equal], start[equal] + n[equal] + length - 1])]
        distinct = first[(np.bincount(value[first])[value[first]] > 1) | periodic[first]]
        if len(distinct):
            # Only stretches of windows whose hash comes up again need sorting.
            text, at, run, offset, hashes = windows_of(texts_of.take(pa.array(distinct)).to_pylist(), length)
            _, where, times = np.unique(hashes, return_inverse=True, return_counts=True)
            again = np.flatnonzero(times[where] > 1)
            new = np.append(True, (again[1:] != again[:-1] + 1) | (run[again[1:]] != run[again[:-1]]))[: len(again)]
            firsts = again[new]
            lasts = again[np.append(np.flatnonzero(new)[1:], len(again)) - 1] if len(again) else again
            whole = text.tobytes()
            stretches = [whole[a : b + length] for a, b in zip(at[firsts].tolist(), at[lasts].tolist())]
            marks = later_windows(stretches, range(len(stretches)), length) if stretches else []
            # One clear window between stretches keeps their marks apart.
            marks = np.concatenate([np.zeros(1, bool), *(x for m in marks for x in (m, np.zeros(1, bool)))]).astype(np.int8)
            begins, ends = np.flatnonzero(np.diff(marks) > 0), np.flatnonzero(np.diff(marks) < 0)
            sizes = lasts - firsts + 2
            stretch = np.searchsorted(np.cumsum(sizes), begins, side="right")
            shift = offset[firsts][stretch] - (np.cumsum(sizes) - sizes)[stretch]
            r = distinct[run[firsts][stretch]]
            spans.append(np.stack([block[r], row[r], start[r] + begins + shift, start[r] + ends + shift + length - 1]))
        return pa.table(dict(zip(("block", "row", "start", "end"), np.concatenate(spans, axis=1))))

    def cut(block: pa.Table, spans: pa.Table) -> pa.Table:
        block = _ordered(block)
        by_row: dict[int, list[tuple[int, int]]] = {}
        for r, a, b in zip(*(spans[k].to_pylist() for k in ("row", "start", "end"))):
            by_row.setdefault(r, []).append((a, b))
        out = []
        for r, own in enumerate(texts(block)):
            own = own.as_py()
            kept, end, n_spans = [], 0, 0
            for a, b in sorted(by_row.get(r, ())):
                if a > end or not n_spans:
                    kept.append(own[end:a])
                    n_spans += 1
                end = max(end, b)
            kept.append(own[end:])
            removed = len(own) - sum(map(len, kept))
            if n_spans and whole_characters:
                kept = [part.decode(errors="ignore").encode() for part in kept]
            out.append((len(own), removed, n_spans, b"".join(kept)))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)]
        return pa.table(dict(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), [block["doc_id"], *columns])))

    answers = corpus_counts(blocks, n_blocks, count, "fingerprint_counts").groupBy("block")
    runs = staged(
        blocks.groupBy("block").cogroup(answers).applyInArrow(meet, RUNS),
        "repeated_runs",
    )
    runs = split_groups(runs, n_blocks, length, most)
    span = "block long, row long, start long, end long"
    compared = (
        runs.where("run is not null").groupBy(F.pmod(F.xxhash64("value"), F.lit(_cells(runs)))).applyInArrow(compare, span)
    )
    known = runs.where("run is null").select("block", "row", "start", F.expr(f"start + n + {length - 1}").alias("end"))
    spans = compared.unionAll(known).groupBy("block")
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return blocks.groupBy("block").cogroup(spans).applyInArrow(cut, result)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    cut = remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
