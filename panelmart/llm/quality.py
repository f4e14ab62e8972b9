"""A byte-level convolutional classifier of text quality, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.common import text_bytes

#: Bytes a filter sees (an even number, as tables cover pairs of bytes), and positions pooled as one chunk.
WIDTH, CHUNK = 6, 256


@dataclass
class QualityModel:
    """Filters over one-hot bytes, their bias, and the weights that combine pooled activations."""

    filters: np.ndarray  # (WIDTH, 256, n filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def pair_tables(self) -> list[np.ndarray]:
        """For each two bytes of a filter, what any pair of values adds: a third of the look-ups of single bytes."""
        f = self.filters
        return [(f[j][:, None] + f[j + 1][None]).reshape(65536, -1) for j in range(0, WIDTH, 2)]

    def pooled(self, texts: list[bytes], tables=None, with_places: bool = False):
        """Each text's mean over its chunks of the largest activation per filter, and what training needs of it.

        Chunks of CHUNK positions cover the whole text; each also sees the first bytes of the next one.
        """
        tables = tables or self.pair_tables()
        real = np.array([max(len(t), 1) for t in texts])
        chunks = -(-(real + WIDTH) // CHUNK)
        data = np.frombuffer(b"".join(t.ljust(c * CHUNK, b"\0") for t, c in zip(texts, chunks)) + b"\0" * WIDTH, np.uint8)
        pairs = data[:-1].astype(np.int32) * 256 + data[1:]
        n = len(data) - WIDTH
        total = np.take(tables[0], pairs[:n], axis=0)
        for j, table in enumerate(tables[1:], 1):
            total += np.take(table, pairs[2 * j:2 * j + n], axis=0)
        first = np.concatenate([[0], np.cumsum(chunks)[:-1]])
        for at, size, c in zip(first * CHUNK, real, chunks):  # padding has no say
            total[at + size:at + c * CHUNK] = -1e9
        by_chunk = total.reshape(-1, CHUNK, total.shape[1])
        largest = np.maximum(by_chunk.max(1) + self.bias, 0)
        covered = -(-real // CHUNK)
        means = np.add.reduceat(largest, first, axis=0) / covered[:, None]
        return (means, by_chunk.argmax(1), largest > 0, data, chunks, covered) if with_places else means

    def score(self, texts: list[bytes], tables=None) -> np.ndarray:
        """The probability of good quality of each text."""
        return 1 / (1 + np.exp(-(self.pooled(texts, tables) @ self.weights + self.offset)))


def train(texts: list[bytes], labels: np.ndarray, n_filters: int = 8, epochs: int = 12, batch: int = 64,
          rate: float = 0.02, seed: int = 7) -> QualityModel:
    """Fits filters and weights by stochastic gradient descent (Adam) on the log loss.

    The gradient of a pooled activation reaches the bytes at its largest position alone.
    Without texts of both labels the model gives their share (one half without any) to every text.
    """
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    model = QualityModel(rng.normal(0, 0.1, (WIDTH, 256, n_filters)).astype(np.float32), np.zeros(n_filters, np.float32),
                         np.zeros(n_filters, np.float32), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    model.weights = rng.normal(0, 0.3, n_filters).astype(np.float32)
    values = [model.filters, model.bias, model.weights, np.array([model.offset], np.float32)]
    mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(texts), batch):
            at = order[start:start + batch]
            means, place, active, data, chunks, covered = model.pooled([texts[i] for i in at], with_places=True)
            error = (1 / (1 + np.exp(-(means @ model.weights + model.offset))) - labels[at]) / len(at)
            back = np.repeat(error / covered, chunks)[:, None] * model.weights * active
            where = place + np.arange(len(place))[:, None] * CHUNK
            grown = np.zeros((WIDTH, 256 * n_filters))
            for j in range(WIDTH):
                index = data[where + j].astype(np.int64) * n_filters + np.arange(n_filters)
                grown[j] = np.bincount(index.ravel(), back.ravel(), 256 * n_filters)
            gradients = [grown.reshape(model.filters.shape) + 1e-5 * model.filters, back.sum(0), means.T @ error, np.array([error.sum()])]
            step += 1
            pace = rate * (1 - epoch / epochs)
            for v, g, m, s in zip(values, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
            model.offset = float(values[3][0])
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth, by the checksum of its id; a null id is kept too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, longest: int = 16_384, doc_id: str = "doc_id",
        text: str = "text", label: str = "quality") -> QualityModel:
    """Trains on at most ``max_rows`` labelled documents of at most ``longest`` bytes, chosen by a hash of their id.

    Held-out documents and rows without a label are never used. Where an id repeats, one of its texts is taken.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & ~held_out(doc_id))
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    # At most max_rows ids are broadcast, so the texts of all others stay where they are.
    rows = (docs.select(F.col(doc_id).alias("_id"), text_bytes(text).alias("_text")).where(F.octet_length("_text") <= longest)
            .join(F.broadcast(chosen), "_id").groupBy("_id").agg(F.min("_text").alias("_text"), F.first("_label").alias("_label"))
            .toArrow().sort_by("_id"))
    return train(rows.column("_text").to_pylist(), rows.column("_label").to_numpy().astype(np.float64))


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the model's probability for every whole text, in column ``name``.

    A null text is scored as an empty one. All other columns pass through; one called ``name`` is replaced.
    """
    docs = docs.drop(name)

    def add(batches):
        tables = model.pair_tables()
        for batch in batches:
            texts = [(t or "").encode("utf-8") for t in batch.column(text).to_pylist()]
            scores = [s for part in _parts(texts) for s in model.score(part, tables).tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(add, f"{fields}, {name} double")


def _parts(texts: list[bytes], most: int = 1_000_000):
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t) + CHUNK
        if size >= most:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]
