"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import in_slices, sum_vectors, text_bytes
from pipewright.session import ship_library

SLOTS = 1 << 16
UNDETERMINED = "und"
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point below 65,536 its lower-case letter, or 0 where it is none."""
    if not _LETTERS:
        table = np.zeros(1 << 16, np.uint32)
        for c in range(1 << 16):
            if unicodedata.category(chr(c))[0] == "L":
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _LETTERS.append(table)
    return _LETTERS[0]


def ngram_slots(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Hashed 1-, 2- and 3-grams of each text's letters, words parted by one gap sign; None without letters."""
    data, bounds = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    letters = np.where(points < 1 << 16, _letters()[np.minimum(points, (1 << 16) - 1)], 0)
    for c in np.unique(points[points >= 1 << 16]):
        if chr(c).isalpha():
            letters[points == c] = ord(chr(c).lower())
    for i in range(len(bounds) - 1):
        x = letters[chars[i]:chars[i + 1]]
        if not x.any():
            yield None
            continue
        x = np.concatenate([[0], x]).astype(np.uint32)
        x = x[(x > 0) | np.concatenate([[True], x[:-1] > 0])] * np.uint32(0x9E3779B1)
        pairs = (x[:-1] ^ (x[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + x[1:]
        triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + x[2:]
        yield np.concatenate([x, pairs, triples]) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Fitted weights (slots x languages), inverse document frequencies and the temperature."""
    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def features(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tfidf(slots, self.idf)

    def predict(self, slots: np.ndarray | None) -> tuple[str, float]:
        if slots is None or not self.languages:
            return UNDETERMINED, 0.0
        at, x = self.features(slots)
        p = softmax(x @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def tfidf(slots: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots that occur and their weights (1 + log count) * idf, scaled to length 1."""
    counts = np.bincount(slots, minlength=SLOTS)
    at = np.flatnonzero(counts)
    x = (1 + np.log(counts[at])) * idf[at]
    return at, x / np.linalg.norm(x)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.001, epochs: int = 3, seed: int = 5) -> np.ndarray:
    """Follow-the-regularised-leader: one step per document, with an elastic-net penalty.

    ``l1`` keeps weights at zero until their summed gradients exceed it; ``l2`` shrinks the others.
    """
    z, n = np.zeros((SLOTS, n_classes)), np.zeros((SLOTS, n_classes))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            at, x = samples[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = np.outer(x, error)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on documents that training left out."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Number of texts with letters, and in how many of them each slot occurs, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        total, seen = np.zeros(SLOTS + 1, np.int64), np.zeros(SLOTS, bool)
        for batch in in_slices(batches, "text"):
            for slots in ngram_slots(batch.column("text")):
                if slots is not None:
                    seen[:] = False
                    seen[slots] = True
                    total[:-1] += seen
                    total[-1] += 1
        yield pa.record_batch({"slot": pa.array([0], pa.int32()), "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                               "payload": pa.array([total.tobytes()], pa.binary())})

    parts = texts.select(F.col(text).alias("text")).mapInArrow(count, "slot int, part int, payload binary")
    row = sum_vectors(parts, "int64").first()
    total = np.frombuffer(row["payload"], np.int64) if row else np.zeros(SLOTS + 1, np.int64)
    return int(total[-1]), total[:-1]


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = 6_000) -> LanguageModel:
    """Fit on the rows with a text and a language.

    Document frequencies count all rows. The weights are trained on at most about
    ``max_documents`` of them, chosen by a hash of the text, with an equal share
    for each language so that rare ones are learned too; a fifth of the chosen
    serves the calibration. Without any such row every prediction is ``und``.
    """
    ship_library(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.ones(SLOTS))
    languages = sorted(sizes)
    n, df = document_frequencies(rows, "text")
    idf = np.log((1 + n) / (1 + df)) + 1
    scale = 1 << 20
    drawn = F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(scale))
    share = max_documents / len(languages)
    keep = F.lit(False)
    for name in languages:
        keep = keep | ((F.col("lang") == name) & (drawn < max(1, int(scale * min(1.0, share / sizes[name])))))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            out = [tfidf(s, idf) if s is not None else None for s in ngram_slots(batch.column("text"))]
            yield pa.record_batch({"lang": batch.column("lang"), "drawn": batch.column("drawn"),
                                   "at": pa.array([x and x[0].astype(np.uint16).tobytes() for x in out], pa.binary()),
                                   "x": pa.array([x and x[1].astype(np.float32).tobytes() for x in out], pa.binary())})

    # Copies of a drawn text count once, however many rows hold it.
    sample = (rows.where(keep).distinct().withColumn("drawn", F.pmod(F.xxhash64(F.lit(4), "text"), F.lit(5)))
              .mapInArrow(vectors, "lang string, drawn long, at binary, x binary").where("at is not null").toPandas()
              .sort_values(["lang", "x"], ignore_index=True))
    samples = [(np.frombuffer(a, np.uint16).astype(np.int64), np.frombuffer(x, np.float32).astype(np.float64)) for a, x in zip(sample["at"], sample["x"])]
    labels = sample["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    held = (sample["drawn"] == 0).to_numpy()
    weights = train([s for s, h in zip(samples, held) if not h], labels[~held], len(languages))
    logits = np.array([x @ weights[at] for (at, x), h in zip(samples, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, weights, idf, calibrate(logits, labels[held]))


def predict_language(texts: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score``, the calibrated probability of that language.

    Whole texts are read. Null texts and texts without a letter get ``und`` and 0.
    Columns with the names of the results are replaced; rows stay as they are.
    """
    spark = texts.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            batch = pa.record_batch({"text": pa.array(column, pa.string())})
            out = [shared.value.predict(s) for part in in_slices(iter([batch]), "text") for s in ngram_slots(part.column("text"))]
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    found: Column = F.pandas_udf(predict, "lang_pred string, score double")(F.col(text))
    return texts.drop("lang_pred", "score").withColumn("__found", found).select("*", "__found.*").drop("__found")
