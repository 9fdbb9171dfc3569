"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Tokens of a batch of texts lie in flat Arrow arrays. Their parent indices and running
byte sums give each token its text and end; a hash join on these keys finds the ends
that both tokenizers share, which cut the text into groups. Every two tokens whose
bytes overlap are a link. Tasks count links per pair of ids for each block of texts,
Spark adds the counts up over the corpus, and each block gets back the totals of the
pairs that it holds.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.tables import staged, table

#: Bytes of text that are tokenized at a time, and whose links are counted together.
PIECE_BYTES, BLOCK_BYTES = 1 << 20, 8 << 20

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: How byte-level BPE splits a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A row per text, with its links as places in the block's sorted ``pairs``, and a row per block with those.
ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links binary, pairs array<long>, uses array<long>"
)


def byte_characters() -> dict[str, int]:
    """The character that byte-level BPE writes for each byte: itself if printable, else one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


NAMES = [column.split()[0] for column in ALIGNED.split(", ")]


class ByteBpe:
    """A byte-level BPE tokenizer file, run by its merge ranks."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        of = byte_characters()
        ids = {bytes(of[c] for c in token): i for token, i in model["vocab"].items()}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of the merges")
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})

    def encode(self, texts: list[str]) -> pa.ListArray:
        return lists([self.encoding.encode_to_numpy(t, disallowed_special=()) for t in texts])


class PieceBpe:
    """A sentence-piece tokenizer file, which puts a space before each text."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.tokens.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("\u2581", " ").encode())

    def encode(self, texts: list[str]) -> pa.ListArray:
        return lists([np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)])


def lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(r) for r in rows]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)))


class Aligner:
    """Two tokenizers, and tables by id of their tokens' bytes, lengths and digits."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.sides = ByteBpe(path_a), PieceBpe(path_b)
        self.bytes = [pa.array(side.tokens, pa.large_binary()) for side in self.sides]
        self.lengths = [pa.array([len(t) for t in side.tokens], pa.int64()) for side in self.sides]
        # "id," and "id|" for the first tokenizer, then "id," and "id;" for the second.
        digits = [[f"{i}{mark}" for i in range(len(side.tokens))] for side, marks in zip(self.sides, (",|", ",;")) for mark in marks]
        self.digits = pa.array([d for part in digits for d in part], pa.large_string())
        self.first_digit = np.cumsum([0, *map(len, digits[:3])])

    def tokens(self, texts: list[str]) -> list[pa.ListArray]:
        """Both tokenizers' ids per text; none where either's bytes are not a space and the text."""
        spaced = [" " + t if t else "" for t in texts]
        found = [self.sides[0].encode(spaced), self.sides[1].encode(texts)]
        same = np.ones(len(texts), bool)
        for ids, bytes_of in zip(found, self.bytes):
            _, ends, data = bytes_of.take(ids.flatten()).buffers()
            ends = np.frombuffer(ends, np.int64)[ids.offsets.to_numpy()]
            joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data])
            same &= pc.equal(joined, pa.array([t.encode() for t in spaced], pa.large_binary())).to_numpy(zero_copy_only=False)
        if same.all():
            return found
        return [lists([row.values.to_numpy() if ok else np.zeros(0, np.int64) for row, ok in zip(ids, same)]) for ids in found]

    def ends(self, ids: pa.ListArray, side: int) -> np.ndarray:
        """Per token a key of its text's number and its end in that text; keys rise."""
        parent = pc.list_parent_indices(ids).cast(pa.int64())
        lengths = self.lengths[side].take(pc.list_flatten(ids))
        running = np.append(0, pc.cumulative_sum(lengths).to_numpy())
        before = running[ids.offsets.to_numpy()[:-1]]
        return (parent.to_numpy() << 32) | (running[1:] - before[parent.to_numpy()])

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[str], np.ndarray]:
        """Counts per text (tokens of either side, groups, links), digests of the groups, and all links in text order.

        A link is written as ``b << 32 | a``, so that the links of one ``b`` are neighbours.
        """
        ids_a, ids_b = self.tokens(texts)
        end_a, end_b = self.ends(ids_a, 0), self.ends(ids_b, 1)
        a, b = ids_a.flatten().to_numpy(), ids_b.flatten().to_numpy()
        shared = pa.table({"end": end_a, "i": np.arange(len(a))}).join(
            pa.table({"end": end_b, "j": np.arange(len(b))}), "end", join_type="inner", use_threads=False
        )
        last_a, last_b = np.sort(shared["i"].to_numpy()), np.sort(shared["j"].to_numpy())

        # A token meets the one that holds its end; at a shared end both say the same.
        inner = np.ones(len(b), bool)
        inner[last_b] = False
        inner = np.flatnonzero(inner)
        links = np.concatenate([b[np.searchsorted(end_b, end_a)] << 32 | a, b[inner] << 32 | a[np.searchsorted(end_a, end_b[inner])]])
        text_of = np.concatenate([end_a, end_b[inner]]) >> 32

        count = lambda rows: np.bincount(rows, minlength=len(texts))
        counts = [count(end_a >> 32), count(end_b >> 32), count(end_a[last_a] >> 32), count(text_of)]
        return counts, self.digests(a, b, last_a, last_b, counts), links[np.argsort(text_of, kind="stable")]

    def digests(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, counts: list[np.ndarray]) -> list[str]:
        """SHA-256 per text of its groups: ids joined by ``,``, sides by ``|``, groups by ``;``; no tokens give an empty text."""
        of_a, of_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        written = np.empty(len(a) + len(b), np.int64)
        marks = a.copy()
        marks[last_a] += self.first_digit[1]
        written[np.arange(len(a)) + np.repeat(np.cumsum(of_b) - of_b, of_a)] = marks
        marks = b + self.first_digit[2]
        marks[last_b] += len(self.sides[1].tokens)
        written[np.arange(len(b)) + np.repeat(np.cumsum(of_a), of_b)] = marks
        line = self.digits.take(pa.array(written))
        at = np.frombuffer(line.buffers()[1], np.int64)[np.append(0, np.cumsum(counts[0] + counts[1]))]
        data = memoryview(line.buffers()[2] or b"")
        return [sha256(data[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(at[:-1].tolist(), at[1:].tolist())]


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(path_a, path_b)


def _cut(texts: list[str], limit: int) -> Iterator[slice]:
    """Runs of whole texts of about ``limit`` characters."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts))


def _aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The texts of ``docs`` (``doc_id``, ``text``) with their counts and links, and the pairs of ids of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(path_a, path_b)
        press = zstandard.ZstdCompressor(level=1)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for part in _cut(texts, BLOCK_BYTES):
                counts, digests, links = [], [], []
                for piece in _cut(texts[part], PIECE_BYTES):
                    found = both.align(texts[part][piece])
                    for all_found, new in zip((counts, digests, links), found):
                        all_found.append(new)
                counts = np.concatenate(counts, axis=1)
                used = pa.table({"pair": np.concatenate(links)}).group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
                pairs = used["pair"].to_numpy()
                places = np.searchsorted(pairs, np.concatenate(links)).astype(np.int32)
                ends = np.cumsum(counts[3])
                packed = [press.compress(places[end - n : end].tobytes()) for end, n in zip(ends.tolist(), counts[3].tolist())]
                n = len(packed)
                blank = lambda kind: [None] * n + [kind]
                columns = [
                    pa.array([block] * (n + 1), pa.int64()),
                    pa.concat_arrays([ids.slice(part.start, n), pa.nulls(1, pa.int64())]),
                    *[pa.array([*c.tolist(), None], pa.int64()) for c in counts],
                    pa.array([*[d for ds in digests for d in ds], None], pa.string()),
                    pa.array([*packed, None], pa.binary()),
                    pa.array(blank(pairs), pa.list_(pa.int64())),
                    pa.array(blank(used["count_all"].to_numpy()), pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, NAMES)
                block += 1

    return docs.mapInArrow(run, ALIGNED)


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row of ``docs``.

    ``path_a`` is a byte-level BPE file, ``path_b`` a sentence-piece file. ``n_groups``
    counts the stretches between ends that both tokenizers share, ``n_links`` the pairs of
    tokens whose bytes overlap. A pair of ids counts how many links of the corpus hold it:
    ``count_sum`` adds this up over the text's links, and ``n_best`` counts those links
    whose pair is the most frequent one of its second id, ties included.

    A null or empty text, and one that a tokenizer does not give back byte for byte, has
    no tokens: zeros and an empty digest. Repeated rows count each time. ``doc_id`` must be
    a whole number or null. An empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    aligned = staged(_aligned(rows, path_a, path_b), "aligned_tokens")

    held = aligned.where("pairs is not null").select("block", F.inline(F.arrays_zip("pairs", "uses"))).withColumnRenamed("pairs", "pair")
    totals = held.groupBy("pair").agg(F.sum("uses").alias("total"))
    by_second = totals.withColumn("b", F.shiftright("pair", 32))
    highest = by_second.groupBy("b").agg(F.max("total").alias("highest"))
    totals = staged(by_second.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best")), "pair_totals")
    answers = held.join(totals, "pair").select(F.col("block").alias("of"), "pair", "total", "best")

    def sum_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        press = zstandard.ZstdDecompressor()
        pairs = pairs.sort_by("pair")
        total, best = pairs["total"].to_numpy(), pairs["best"].to_numpy()
        places = [np.frombuffer(press.decompress(x.as_py()), np.int32) for x in texts["links"]]
        sums = {"n_best": [int(best[p].sum()) for p in places], "count_sum": [int(total[p].sum()) for p in places]}
        for name, values in sums.items():
            texts = texts.append_column(name, pa.array(values, pa.int64()))
        return texts.select(columns)

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in columns)
    texts = aligned.where("links is not null").drop("pairs", "uses")
    return texts.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(sum_up, schema)


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents under both tokenizers of the folder ``tokenizers`` (``TOKENIZER_DIR`` by default)."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(table(spark, folder, "documents"), os.path.join(files, BYTE_BPE), os.path.join(files, PIECE_BPE))
