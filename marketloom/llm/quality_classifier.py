"""Document quality classifier: random-indexing word vectors and a small numpy network.

Words are hashed into a fixed table. Each slot has a sparse random index vector; its word
vector is the sum of the index vectors of its neighbours over the whole corpus. A document
is pooled from the vectors of its words: mean over all words and mean over distinct words
(they part where text repeats), and a few pooled magnitudes. A two-layer network, trained on
labelled documents, gives a score; a temperature fitted on rows it was not trained on makes
the scores probabilities.

The word table has a fixed size (``SLOTS`` x ``WIDTH`` floats, 8 MB); that and at most
``MAX_TRAINING`` pooled documents are all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.near_duplicates import WordHasher
from marketloom.llm.chunks import slices
from marketloom.llm.store import documents

SLOTS, WIDTH, ONES = 1 << 15, 64, 4
BLOCK = 1 << 11
MAX_TRAINING = 20_000
HIDDEN, EPOCHS, RATE = 32, 40, 0.01
SLICE_BYTES = 2_000_000
CUT = 0.3


def _slots(column: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(from, to, word slots in order, words per text) for slices of a text column."""
    for a, b in slices(column, SLICE_BYTES):
        words, counts = hasher([text or b"" for text in column.slice(a, b - a).cast(pa.binary()).to_pylist()])
        yield a, b, (words % np.uint64(SLOTS)).astype(np.int64), counts


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the ``ONES`` non-zero entries of each slot's index vector."""
    rng = np.random.default_rng(3)
    return rng.integers(0, WIDTH, (SLOTS, ONES)), rng.choice([-1.0, 1.0], (SLOTS, ONES))


def word_vectors(df: DataFrame) -> np.ndarray:
    """Unit-length vector per slot, from the neighbours of all words of ``df.text``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (place, sign), hasher = index_vectors(), WordHasher(fold_case=False)
        total = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for _, _, slot, counts in _slots(batch.column(0), hasher):
                text = np.repeat(np.arange(len(counts)), counts)
                same = text[1:] == text[:-1]
                left, right = slot[:-1][same], slot[1:][same]
                for word, near in ((left, right), (right, left)):
                    for k in range(ONES):
                        total += np.bincount(word * WIDTH + place[near, k], sign[near, k], SLOTS * WIDTH)
        blocks = total.astype(np.float32).reshape(-1, BLOCK * WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([x.tobytes() for x in blocks], pa.binary())],
                                         names=["block", "sums"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK * WIDTH)
        for batch in batches:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.astype(np.float32).tobytes()], pa.binary())],
                                         names=["block", "sums"])

    rows = df.select(F.col("text").cast("string")).mapInArrow(gather, "block int, sums binary").groupBy("block").applyInArrow(
        add, "block int, sums binary").collect()
    table = np.zeros((SLOTS // BLOCK, BLOCK * WIDTH), np.float32)
    for row in rows:
        table[row["block"]] = np.frombuffer(row["sums"], np.float32)
    table = table.reshape(SLOTS, WIDTH)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)


def pooled(column: pa.Array, vectors: np.ndarray, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray]]:
    """(from, to, features) for slices of a text column; texts without words are all zero."""
    for a, b, slot, counts in _slots(column, hasher):
        text = np.repeat(np.arange(b - a), counts)
        def mean(text: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            n = np.bincount(text, minlength=b - a)
            ends = np.cumsum(n)
            out = np.zeros((b - a, WIDTH), np.float32)
            full = np.flatnonzero(n)
            if len(full):
                out[full] = np.add.reduceat(vectors[slot], (ends - n)[full], axis=0) / n[full, None]
            return out, n
        every, n = mean(text, slot)
        distinct = np.unique(text * SLOTS + slot)
        once, kinds = mean(distinct // SLOTS, distinct % SLOTS)
        size = np.stack([np.log1p(n), kinds / np.maximum(n, 1), np.linalg.norm(every, axis=1), np.linalg.norm(once, axis=1)], 1)
        yield a, b, np.concatenate([every, once, size], 1).astype(np.float32)


class Network:
    """Two layers with a temperature; inputs are standardised by the training rows."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        rng = np.random.default_rng(5)
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-3
        part = rng.random(len(labels)) < 0.15                      # kept for the temperature
        if part.all() or not part.any():
            part = np.zeros(len(labels), bool)
        x, y = (features[~part] - self.mean) / self.scale, labels[~part].astype(float)
        width = features.shape[1]
        self.weights = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(y))
            for at in range(0, len(y), 256):
                rows = order[at:at + 256]
                hidden = np.maximum(x[rows] @ self.weights[0] + self.weights[1], 0)
                error = (1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3]))) - y[rows]) / len(rows)
                back = np.outer(error, self.weights[2]) * (hidden > 0)
                slopes, step = [x[rows].T @ back + 1e-4 * self.weights[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)], step + 1
                for w, slope, m, v in zip(self.weights, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope ** 2 - v)
                    w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        self.temperature = 1.0
        if part.any():
            logit, y = self._logit(features[part]), labels[part]
            loss = lambda t: np.logaddexp(0, np.where(y == 1, -logit, logit) / t).mean()
            self.temperature = float(min(np.geomspace(0.25, 16, 97), key=loss))

    def _logit(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum((features - self.mean) / self.scale @ self.weights[0] + self.weights[1], 0)
        return hidden @ self.weights[2] + self.weights[3]

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logit(features) / self.temperature, -50, 50)))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a digest of its id; its label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score_documents(df: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``df`` (doc_id, text).

    ``labels`` has doc_id and quality (0 or 1; others are ignored). At most ``max_training``
    labelled documents, chosen by a digest of their id, train the network. Null texts count
    as empty and get a score too. Without labels of both kinds every score is 0.5.
    """
    spark = df.sparkSession
    df = df.select("doc_id", F.col("text").cast("string"))
    vectors = spark.sparkContext.broadcast(word_vectors(df))
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=False)
        for batch in batches:
            for a, b, x in pooled(batch.column(0), vectors.value, hasher):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(a, b - a), pa.array([row.tobytes() for row in x], pa.binary())],
                                                 names=["quality", "features"])

    rows = df.join(F.broadcast(known), "doc_id").select("text", F.col("quality").cast("int")).mapInArrow(
        features, "quality int, features binary").orderBy("features", "quality").collect()
    y = np.array([row["quality"] for row in rows])
    network = None
    if len(set(y.tolist())) == 2:
        network = Network(np.stack([np.frombuffer(row["features"], np.float32) for row in rows]), y)
    shared = spark.sparkContext.broadcast(vars(network) if network else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, network = WordHasher(fold_case=False), Network.__new__(Network)
        vars(network).update(shared.value or {})
        for batch in batches:
            for a, b, x in pooled(batch.column(1), vectors.value, hasher):
                value = network(x).astype(float) if shared.value else np.full(b - a, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(value)], names=["doc_id", "score"])

    return df.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def document_scores(spark, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    return score_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
