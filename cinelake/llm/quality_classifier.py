"""Text quality as a small byte-level convolutional network, in numpy.

A text's bytes are cut into chunks that overlap by a filter's width, so
every window of the whole text is seen once.  Learned filters slide over each
chunk and their strongest responses are kept; a hidden layer reads these per
chunk, and its mean over all chunks gives one probability.  The network
learns on the driver from a bounded sample of labelled texts; every
text is scored whole, in the tasks that hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cinelake.llm.text import map_texts, utf8

WIDTH = 6
FILTERS = 32
EMBEDDING = 8
HIDDEN = 12
CHUNK = 256
# Chunks convolved at once; their responses are the largest array that scoring holds.
BLOCK = 16
# Labelled texts learned from: so many of each label, none longer than so many bytes.
SAMPLE_PER_LABEL = 2_000
SAMPLE_BYTES = 20_000
STEPS = 500
BATCH = 48

SCORE = StructType([StructField("score", DoubleType())])


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte windows [chunk, position] of each text, zero-padded at its end, and each text's first chunk.

    An empty text has one chunk of padding.
    """
    count = np.maximum(-(-np.diff(offsets) // CHUNK), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(count)), count)
    start = offsets[text] + (np.arange(first[-1]) - first[text]) * CHUNK
    at = start[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < offsets[text + 1][:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.minimum(at, len(data))], np.uint8(0)), first


class ByteNetwork:
    """The network's weights, its forward pass and its training."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale=1.0: (rng.standard_normal(shape) * scale).astype(np.float32)
        codes = np.arange(256)
        kinds = [(codes >= 97) & (codes < 123), (codes >= 65) & (codes < 91), (codes >= 48) & (codes < 58),
                 np.isin(codes, list(b" \t\n\r")), codes >= 128, codes == 0, (codes > 32) & (codes < 48)]
        embedding = normal(256, EMBEDDING, scale=0.5)
        embedding[:, :len(kinds)] += np.array(kinds, np.float32).T * 1.5
        self.weights = {
            "embedding": embedding, "filters": normal(WIDTH, EMBEDDING, FILTERS, scale=0.25),
            "filter_bias": np.zeros(FILTERS, np.float32), "hidden": normal(FILTERS, HIDDEN, scale=0.2),
            "hidden_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, scale=0.3),
            "out_bias": np.zeros(1, np.float32)}

    def _pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response per chunk and, if asked, its position."""
        w = self.weights
        tables = np.einsum("be,kef->kbf", w["embedding"], w["filters"])
        tables[0] += w["filter_bias"]
        best = np.empty((len(windows), FILTERS), np.float32)
        position = np.empty((len(windows), FILTERS), np.int64) if where else None
        for i in range(0, len(windows), BLOCK):
            part = windows[i:i + BLOCK]
            response = tables[0].take(part[:, :CHUNK], axis=0)
            for k in range(1, WIDTH):
                response += tables[k].take(part[:, k:k + CHUNK], axis=0)
            if where:
                position[i:i + BLOCK] = response.argmax(axis=1)
            best[i:i + BLOCK] = response.max(axis=1)
        return np.maximum(best, 0), position

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each text's label being 1."""
        windows, first = chunks(data, offsets)
        w = self.weights
        hidden = np.tanh(self._pooled(windows)[0] @ w["hidden"] + w["hidden_bias"])
        mean = np.add.reduceat(hidden, first[:-1], axis=0) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-np.clip(mean @ w["out"] + w["out_bias"], -30, 30).astype(np.float64)))

    def gradients(self, windows: np.ndarray, first: np.ndarray, labels: np.ndarray,
                  importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss; only the windows that won the pooling carry any."""
        w = self.weights
        pooled, position = self._pooled(windows, where=True)
        hidden = np.tanh(pooled @ w["hidden"] + w["hidden_bias"])
        count = np.diff(first)
        mean = np.add.reduceat(hidden, first[:-1], axis=0) / count[:, None]
        p = 1 / (1 + np.exp(-np.clip(mean @ w["out"] + w["out_bias"], -30, 30)))
        error = ((p - labels) * importance / len(labels)).astype(np.float32)
        text = np.repeat(np.arange(len(count)), count)
        to_hidden = (error / count)[text, None] * w["out"] * (1 - hidden ** 2)
        to_pooled = (to_hidden @ w["hidden"].T) * (pooled > 0)
        out = {"out": mean.T @ error, "out_bias": error.sum(keepdims=True), "hidden": pooled.T @ to_hidden,
               "hidden_bias": to_hidden.sum(axis=0), "filter_bias": to_pooled.sum(axis=0),
               "filters": np.zeros_like(w["filters"]), "embedding": np.zeros_like(w["embedding"])}
        rows = np.arange(len(windows))[:, None]
        for k in range(WIDTH):
            won = windows[rows, position + k]
            out["filters"][k] = np.einsum("nfe,nf->ef", w["embedding"][won], to_pooled)
            for e in range(EMBEDDING):
                out["embedding"][:, e] += np.bincount(won.ravel(), (to_pooled * w["filters"][k, e]).ravel(), 256)
        return out

    def train(self, texts: list[str], labels: np.ndarray, importance: np.ndarray, steps: int = STEPS,
              rate: float = 0.004, decay: float = 1e-4, seed: int = 11) -> "ByteNetwork":
        """Adam over batches of whole texts; the number of steps is fixed, so its cost is too."""
        rng = np.random.default_rng(seed)
        data, offsets = utf8(pa.array(texts, pa.large_string()))
        windows, first = chunks(data, offsets)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        order = np.empty(0, np.int64)
        for step in range(1, steps + 1):
            if len(order) < min(BATCH, len(texts)):
                order = rng.permutation(len(texts))
            batch, order = order[:BATCH], order[BATCH:]
            count = first[batch + 1] - first[batch]
            begin = np.concatenate([[0], np.cumsum(count)])
            at = np.repeat(first[batch] - begin[:-1], count) + np.arange(begin[-1])
            found = self.gradients(windows[at], begin, labels[batch], importance[batch])
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in found.items():
                g = g + decay * self.weights[k]
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                self.weights[k] -= now * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        return self


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          per_label: int = SAMPLE_PER_LABEL, max_bytes: int = SAMPLE_BYTES) -> ByteNetwork:
    """Learn from at most ``per_label`` texts of each label, chosen by a hash of their key.

    Rows without a label, longer texts and keys without a document are not
    learned from.  Weights restore the labels' shares in the whole table.
    Without any labelled text, the untrained network is returned.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("_label"))
    shares = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    picked = None
    for value in shares:
        some = known.where(F.col("_label") == value).orderBy(F.xxhash64(key), key).limit(per_label)
        picked = some if picked is None else picked.unionByName(some)
    network = ByteNetwork()
    if picked is None:
        return network
    rows = (docs.select(key, F.col("text").cast("string").alias("_text")).join(F.broadcast(picked), key)
            .where(F.octet_length("_text") <= max_bytes).select("_text", "_label", F.xxhash64(key).alias("_order"))
            .collect())
    rows.sort(key=lambda r: (r["_order"], r["_text"]))
    if not rows:
        return network
    values = np.array([r["_label"] for r in rows], np.float32)
    found = {v: max((values == v).sum(), 1) for v in (0, 1)}
    importance = np.where(values == 1, shares.get(1, 0) / found[1], shares.get(0, 0) / found[0])
    return network.train([r["_text"] for r in rows], values, (importance / importance.mean()).astype(np.float32))


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of each whole text; null counts as empty.

    An input column of the name ``score`` is replaced; ``keep`` names the
    input columns to return, all by default.
    """
    return map_texts(docs, text, SCORE, lambda texts: [pa.array(network.score(*utf8(texts)))], keep,
                     slice_bytes=1 << 20)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned from labels of the four fifths that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    network = train(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), network,
                           keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
