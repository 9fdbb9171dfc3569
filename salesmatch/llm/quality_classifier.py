"""Quality classifier learnt from trusted good documents and unlabelled text.

Positive-unlabelled learning: with a share ``prior`` of good documents in the
unlabelled text, its risk as "bad" minus the good documents' part of it estimates the
risk on bad documents without any bad example; the estimate is kept from going below
zero, so the model cannot gain by overfitting. Features describe the shape of a whole
text: which kinds of characters follow each other, and how words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.tables import table
from salesmatch.llm.tokens import pieces, word_hashes

#: Kinds of bytes: lower case, capitals, digits, white space, non-ASCII, control; each group of marks on its own.
_KINDS = np.full(256, 5, np.uint8)
for _kind, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\f", range(128, 256), b"", b"\n", b".,;:", b"!", b"?", b"#*", b"$%&", b"|<>=/\\", b"'\"`", b"()[]{}", b"-_+~^@")
):
    _KINDS[list(_bytes)] = _kind
N_FEATURES = 256 + 3

#: At most about this many texts of each of the two samples train the model.
SAMPLE = 8000


def features(column: pa.Array) -> np.ndarray:
    """One row per text: roots of the shares of kind pairs, repeated neighbours, distinct words, and length."""
    out = np.zeros((len(column), N_FEATURES), np.float32)
    for first, text, offsets in pieces(column):
        kinds = _KINDS[text]
        pairs = kinds[:-1].astype(np.int64) * 16 + kinds[1:]
        hashes, words = word_hashes(text, offsets)
        for i in range(len(offsets) - 1):
            start, end, own = offsets[i], offsets[i + 1], hashes[words[i] : words[i + 1]]
            row = out[first + i]
            if end - start > 1:
                row[:256] = np.sqrt(np.bincount(pairs[start : end - 1], minlength=256) / (end - start - 1))
            if len(own) > 1:
                row[256] = np.mean(own[1:] == own[:-1])
                row[257] = len(np.unique(own)) / len(own)
            row[258] = np.log1p(len(own)) / 10
    return out


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with the least non-negative unbiased risk (Adam steps)."""
    x = np.concatenate([positive, unlabelled]).astype(np.float64)
    x = np.hstack([x, np.ones((len(x), 1))])
    n_p, n_u = len(positive), len(unlabelled)
    w, mean, square = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, rounds + 1):
        score = x @ w
        good = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        loss_bad = np.logaddexp(0, score)
        as_bad = loss_bad[n_p:].mean() - prior * loss_bad[:n_p].mean()
        push = np.concatenate([-prior * good[:n_p] / n_p, good[n_p:] / n_u])
        if as_bad < 0:
            push = -push
        else:
            push[:n_p] -= prior * (1 - good[:n_p]) / n_p
        slope = push @ x + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _with_features(docs: DataFrame, text: str, key: str) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column(1)).reshape(-1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found), N_FEATURES).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["key", "features"])

    return docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(add, "key int, features array<float>")


def _sample(docs: DataFrame, doc_id: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their id; all rows when there are fewer."""
    n = docs.count()
    return docs if n <= most else docs.where(F.pmod(F.xxhash64(doc_id, F.lit(5)), F.lit(1 << 30)) < int(most / n * (1 << 30)))


def train(docs: DataFrame, good: DataFrame, prior: float, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Fit on about ``sample`` trusted ``good`` documents and ``sample`` documents of any kind.

    ``prior`` is the estimated share of good documents in ``docs``. Without a good or
    an unlabelled document the model is flat and answers the prior.
    """
    both = _sample(good, doc_id, sample).select(F.lit(1).alias("good"), text).unionAll(
        _sample(docs, doc_id, sample).select(F.lit(0).alias("good"), text)
    )
    rows = _with_features(both, text, "good").toArrow()
    x = np.array(rows["features"].combine_chunks().flatten()).reshape(-1, N_FEATURES)
    y = np.array(rows["key"])
    prior = min(0.99, max(0.01, prior))
    if not (y == 1).any() or not (y == 0).any():
        return np.zeros(N_FEATURES), float(np.log(prior / (1 - prior)))
    return fit(x[y == 1], x[y == 0], prior)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from 0.5 on) to each row.

    Only the text counts; null and empty texts are scored like any other. Repeated
    rows score alike, and columns named like a result are replaced.
    """
    weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = features(pa.array(texts, pa.binary())).astype(np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ weights + bias, -50, 50))))

    return docs.withColumn("score", score(F.col(text).cast("binary"))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fold that trains nothing: a third of the documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt outside the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", held_out())
    known = table(spark, folder, "labels").where(~held_out() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0]
    train_docs = docs.where("not held_out")
    good = train_docs.join(_sample(known.where("quality = 1"), "doc_id", SAMPLE).select("doc_id"), "doc_id", "left_semi")
    model = train(train_docs, good, 0.5 if prior is None else prior)
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")
