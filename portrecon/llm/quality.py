"""Scores documents with a small convolutional network over their bytes, written in numpy.

A text's bytes are cut into overlapping chunks that together cover all of it.
Every chunk passes learned filters over short byte windows; each filter keeps
its strongest and its mean response, pooled over the chunks, and one hidden
layer combines them into a probability. The network is trained on a bounded,
repeatable sample of labelled documents, long ones chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.llm.common import document_texts, read, stored

WIDTH = 8  # bytes that a filter sees
STRIDE = 4
DEPTH = 6  # numbers that stand for a byte
FILTERS = 24
CHUNK = 4096  # filter positions of a chunk; the next one starts a filter's width before it ends
SAMPLE = 2000
SAMPLE_BYTES = 5_000_000  # of each class, after which no more documents follow
GOOD_WEIGHT = 4
THRESHOLD = 0.7


def _chunks(text: bytes) -> np.ndarray:
    """Byte windows of ``text`` in rows of WIDTH, STRIDE apart; the end is filled up with zeros."""
    size = max(WIDTH, -(-len(text) // STRIDE) * STRIDE + WIDTH - STRIDE)
    padded = np.zeros(size, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[::STRIDE]


class ByteNetwork:
    """Byte table, filters, pooling, one hidden layer and a logistic output."""

    def __init__(self, seed: int = 7, hidden: int = 16):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32)
        self.table[0] = 0
        self.filters = rng.normal(0, (WIDTH * DEPTH) ** -0.5 * 2, (WIDTH * DEPTH, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.mix = rng.normal(0, (2 * FILTERS) ** -0.5, (2 * FILTERS, hidden)).astype(np.float32)
        self.mix_bias = np.zeros(hidden, np.float32)
        self.out = rng.normal(0, hidden ** -0.5, hidden).astype(np.float32)
        self.out_bias = np.zeros(1, np.float32)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        seen = self.table[windows].reshape(len(windows), -1)
        return np.maximum(seen @ self.filters + self.bias, 0)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest and mean response over the chunks, where it was strongest, and the last chunk's."""
        best, where, total = np.full(FILTERS, -1, np.float32), np.zeros(FILTERS, np.int64), np.zeros(FILTERS)
        for start in range(0, len(windows), CHUNK):
            r = self.responses(windows[start:start + CHUNK])
            at = r.argmax(0)
            top = r[at, range(FILTERS)]
            where = np.where(top > best, start + at, where)
            best = np.maximum(best, top)
            total += r.sum(0)
        return np.concatenate([best, total / len(windows)]).astype(np.float32), where, r

    def combine(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(features @ self.mix + self.mix_bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.out_bias, -30, 30))), hidden

    def score(self, text: bytes) -> float:
        return float(self.combine(self.pooled(_chunks(text))[0])[0].item())

    def weights(self) -> list[np.ndarray]:
        return [self.table, self.filters, self.bias, self.mix, self.mix_bias, self.out, self.out_bias]

    def gradients(self, text: bytes, label: int, weight: float) -> list[np.ndarray]:
        """Of the weighted log loss of one text, for each array of ``weights()``."""
        windows = _chunks(text)
        features, where, last = self.pooled(windows)
        p, hidden = self.combine(features)
        error = np.float32(weight * (p.item() - label))
        to_hidden = error * self.out * (hidden > 0)
        to_features = self.mix @ to_hidden
        table, filters, bias = np.zeros_like(self.table), np.zeros_like(self.filters), np.zeros_like(self.bias)
        for start in range(0, len(windows), CHUNK):
            codes = windows[start:start + CHUNK]
            seen = self.table[codes].reshape(len(codes), -1)
            to_r = np.tile(to_features[FILTERS:] / len(windows), (len(codes), 1))
            here = np.flatnonzero((where >= start) & (where < start + len(codes)))
            to_r[where[here] - start, here] += to_features[here]
            to_r *= (last if len(codes) == len(windows) else self.responses(codes)) > 0
            # Neighbouring windows share half their bytes, so each byte is counted once.
            to_seen = (to_r @ self.filters.T).reshape(-1, WIDTH // STRIDE, STRIDE * DEPTH)
            to_bytes = np.zeros((len(codes) + 1, STRIDE * DEPTH), np.float32)
            to_bytes[:-1] += to_seen[:, 0]
            to_bytes[1:] += to_seen[:, 1]
            to_bytes = to_bytes.reshape(-1, DEPTH)
            flat = np.append(codes[:, :STRIDE], codes[-1, STRIDE:])
            table += np.stack([np.bincount(flat, to_bytes[:, k], 256) for k in range(DEPTH)], 1).astype(np.float32)
            filters += seen.T @ to_r
            bias += to_r.sum(0)
        return [table, filters, bias, np.outer(features, to_hidden), to_hidden, error * hidden, np.array([error])]

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 16, rate: float = 4e-3) -> None:
        """Adam over shuffled batches. Good texts weigh GOOD_WEIGHT times as much as bad ones, whatever their
        numbers, since most documents are good and losing one costs more than keeping a bad one."""
        share = labels.mean().clip(0.01, 0.99)
        weight = np.where(labels == 1, GOOD_WEIGHT / share, 1 / (1 - share)) / (1 + GOOD_WEIGHT)
        first, second = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        rng, step = np.random.default_rng(11), 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for run in np.split(order, range(batch, len(order), batch)):
                sums = [sum(g) / len(run) for g in zip(
                    *(self.gradients(texts[i], labels[i], weight[i]) for i in run), strict=True)]
                step += 1
                speed = rate * (1 - epoch / epochs) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
                for w, g, m, v in zip(self.weights(), sums, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= (speed * m / (np.sqrt(v) + 1e-8)).astype(np.float32)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(4)) == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> ByteNetwork:
    """Fit on labelled documents of any length, at most ``sample`` of each class, in the order of a hash of the id.

    No more follow once a class has ``sample_bytes`` of text, so what is learnt from stays bounded without a limit on
    a single text. With labels of one class only, every document gets its side, and without any all count as good,
    since nothing speaks against them.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter(
        F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("draw", F.xxhash64("doc_id"))
    chosen = [present.filter(F.col("quality") == q).orderBy("draw", "doc_id").limit(sample) for q in (0, 1)]
    texts = stored(document_texts(docs).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id"), "quality")
    before = F.sum(F.octet_length("text")).over(Window.partitionBy("quality").orderBy("draw", "doc_id", F.xxhash64("text")).rowsBetween(
        Window.unboundedPreceding, -1))
    sizes = texts.select("doc_id", "quality", F.coalesce(before, F.lit(0)).alias("before")).filter(F.col("before") < sample_bytes)
    got = texts.join(F.broadcast(sizes.select("doc_id").distinct()), "doc_id", "left_semi").orderBy(
        "quality", "draw", "doc_id", F.xxhash64("text")).select("text", "quality").toPandas()
    network = ByteNetwork()
    y = got["quality"].to_numpy(np.int64)
    if len(set(y)) == 2:
        network.fit([t.encode() for t in got["text"]], y)
    else:
        network.out[:] = 0
        network.out_bias[:] = -3 if len(y) and not y[0] else 3
    return network


def score(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good; a column of that name gives way.

    Null and empty texts are scored as empty, equal texts alike, and long ones chunk by chunk.
    """
    apply = F.pandas_udf(_scorer(network), "double")
    return docs.withColumn("score", apply(F.coalesce("text", F.lit(""))))


def _scorer(network: ByteNetwork) -> Callable[[Iterable[pd.Series]], Iterator[pd.Series]]:
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([network.score(t.encode()) for t in texts], dtype="float64")
    return scores


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document of the table; a score of 0.7 or more predicts a good one."""
    docs = read(spark, folder, "documents")
    scored = score(docs.select("doc_id", "text"), train(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
