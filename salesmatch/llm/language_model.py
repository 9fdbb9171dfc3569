"""Scoring texts with an n-gram language model by deleted interpolation.

The chance of a word is a mixture of its share after the word before it and its
smoothed share of all words. How much the pair counts depends on how often the word
before occurred: contexts fall into frequency buckets, and each bucket's weight is
learnt by expectation-maximisation on documents whose own counts are taken out first.
Counts cover the whole training corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.blocks import block_count, corpus_counts, packed, texts, totals_of
from salesmatch.llm.tables import table
from salesmatch.llm.tokens import mix, pieces, word_hashes

END, START = np.uint64(0x1234567), np.uint64(0x89ABCDE)
HELD_OUT, TUNING, OTHER = 0, 1, 2
ADDED = 0.1
#: Steps of the logarithm in which tuning tokens are tallied; NEVER marks a pair not seen elsewhere.
STEP, NEVER = 0.02, -(1 << 20)

SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def token_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every token (odd), of every pair with the token before (even), and each text's first token.

    Every text ends with one end token; a pair that starts a text has a start mark before it.
    """
    words, firsts, done = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, text, offsets in pieces(column):
        hashes, first = word_hashes(text, offsets)
        words.append(np.insert(hashes, first[1:], END))
        firsts.append(first[1:] + np.arange(1, len(first)) + done)
        done += len(words[-1])
    words, firsts = np.concatenate(words), np.concatenate(firsts)
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[firsts[:-1]] = START
    return words | np.uint64(1), mix(before * np.uint64(0x9E3779B97F4A7C15) + words) & ~np.uint64(1), firsts


def _count(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a block, counted over its training texts."""
    words, pairs, firsts = token_keys(texts(block))
    train = np.repeat(block["fold"].to_numpy() != HELD_OUT, np.diff(firsts))
    keys, where = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return keys, np.bincount(where, np.tile(train, 2), len(keys))


class _Counted:
    """The tokens of a block with their corpus-wide counts."""

    def __init__(self, block: pa.Table, answers: pa.Table, n_train_texts: int):
        self.words, self.pairs, self.firsts = token_keys(texts(block))
        keys = np.unique(np.concatenate([self.words, self.pairs]))
        totals = totals_of(answers)
        self.word = totals[np.searchsorted(keys, self.words)]
        self.pair = totals[np.searchsorted(keys, self.pairs)]
        self.context = np.empty_like(self.word)
        self.context[1:] = self.word[:-1]
        self.context[self.firsts[:-1]] = n_train_texts


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(context, 0) + 1)).astype(np.int64)


def learn_weights(tally: list[tuple[int, int, int]], rounds: int = 100) -> np.ndarray:
    """Per context bucket the weight of the pair's share, from (bucket, log ratio step, tokens) counts."""
    weights = np.zeros(64)
    for bucket in {b for b, _, _ in tally}:
        steps, n = np.array([(s, n) for b, s, n in tally if b == bucket], float).T
        ratio = np.where(steps == NEVER, 0.0, np.exp(np.clip(steps * STEP, -300, 300)))
        weight = 0.5
        for _ in range(rounds):
            weight = float((n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum())
            weight = min(weight, 0.999)
        weights[bucket] = weight
    return weights


def score_texts(docs: DataFrame, fold: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row.

    ``fold`` is 0 for held-out documents, 1 for training documents that also tune the
    mixture, 2 for other training documents. ``n_known`` counts tokens seen in training,
    ``train_tokens`` is the size of the training corpus, ``base_score`` the smoothed
    single-word log10 probability and ``score`` the model's. A null or empty text is one
    end token. Repeated rows are scored, and counted, one by one; no rows give no rows.
    """
    n_other = block_count(docs, text)
    n_tuning = -(-n_other // 10)
    source = docs.select(F.col(doc_id).alias("doc_id"), fold.cast("int").alias("fold"), F.col(text).cast("binary").alias("text"))
    spread = F.xxhash64("doc_id", F.octet_length("text"))
    own = F.pmod(spread, F.lit(n_other)) + n_tuning
    blocks = packed(source, F.when(F.col("fold") == TUNING, F.pmod(spread, F.lit(n_tuning))).otherwise(own))
    answers = corpus_counts(blocks, n_other + n_tuning, _count, "ngram_counts")
    distinct, tokens = answers.agg(F.sum("own_keys"), F.sum("own_total")).first()
    distinct, tokens = distinct or 0, tokens or 0
    n_texts = source.where(f"fold != {HELD_OUT}").count()

    def word_share(count: np.ndarray, taken: np.ndarray | int = 0) -> np.ndarray:
        return (count + ADDED) / (tokens - taken + ADDED * (distinct + 1))

    def tune(block: pa.Table, answers: pa.Table) -> pa.Table:
        """Tally the tokens of a tuning block, each text's own counts taken out."""
        c = _Counted(block, answers, n_texts)
        lengths = np.diff(c.firsts)
        owner = np.repeat(np.arange(len(lengths)), lengths).astype(np.uint64)

        def others(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
            _, where, own = np.unique(mix(keys + owner * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
            return totals - own[where]

        word, pair = others(c.words, c.word), others(c.pairs, c.pair)
        context = np.empty_like(word)
        context[1:] = word[:-1]
        context[c.firsts[:-1]] = n_texts - 1
        known = context > 0
        word, pair, context = word[known], pair[known], context[known]
        share = word_share(word, np.repeat(lengths, lengths)[known])
        step = np.full(len(pair), NEVER)
        seen = pair > 0
        step[seen] = np.round(np.log(pair[seen] / context[seen] / share[seen]) / STEP)
        cells, n = np.unique(np.stack([_bucket(context), step]), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "step": cells[1], "n": n})

    first = f"block < {n_tuning}"
    tally = (
        blocks.where(first)
        .groupBy("block")
        .cogroup(answers.where(first).groupBy("block"))
        .applyInArrow(tune, "bucket long, step long, n long")
        .groupBy("bucket", "step")
        .agg(F.sum("n"))
        .collect()
    )
    weights = learn_weights([tuple(row) for row in tally])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        c = _Counted(block, answers, n_texts)
        share = word_share(c.word)
        weight = np.where(c.context > 0, weights[_bucket(c.context)], 0.0)
        mixed = weight * c.pair / np.maximum(c.context, 1) + (1 - weight) * share
        add = lambda x: np.add.reduceat(x, c.firsts[:-1])
        values = [
            block["doc_id"],
            pa.array(block["fold"].to_numpy() == HELD_OUT),
            np.diff(c.firsts),
            add((c.word > 0).astype(np.int64)),
            np.full(block.num_rows, tokens),
            add(np.log10(share)),
            add(np.log10(mixed)),
        ]
        return pa.table(dict(zip((part.split()[0] for part in SCHEMA.split(", ")), values)))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCHEMA)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the training documents."""
    part = F.crc32(F.col("doc_id").cast("string")) % 10
    fold = F.when(part == 0, HELD_OUT).when(part == 1, TUNING).otherwise(OTHER)
    return score_texts(table(spark, folder, "documents"), fold)
