"""Passages that repeat across documents, found by runs of consecutive sentences.

Sentences of eight words or more are also cut before the word with the smallest
hash of every eight in a row. Both copies of a passage are then cut alike, and any 50
repeated words hold a whole run, with or without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewright.llm.common import in_slices, text_bytes
from pipewright.llm.words import hash_words, marks, run_hashes
from pipewright.session import ship_library

_WINDOW = 8
_CHECK_STEP = 0xA0761D6478BD642F


def cut_long(words: np.ndarray, begins: np.ndarray) -> None:
    """Mark in ``begins`` the word with the smallest hash of every ``_WINDOW`` words in a row of one sentence."""
    n = len(words) - _WINDOW + 1
    if n < 1:
        return
    sentence = np.cumsum(begins)
    whole = sentence[:n] == sentence[_WINDOW - 1:]
    least = words[:n].copy()
    for k in range(1, _WINDOW):
        np.minimum(least, words[k:n + k], out=least)
    for k in range(_WINDOW):
        begins[k:n + k] |= whole & (words[k:n + k] == least)


def sentence_starts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: hashes of its words, the first word of each sentence (and the number of words), and the sentences' first bytes."""
    data, bounds = text_bytes(column)
    marked, gap, new = marks(data)
    words, starts, ends = hash_words(data, gap, new)
    stops = np.concatenate([[0], np.cumsum(marked)])
    begins = np.ones(len(words), bool)
    begins[1:] = stops[starts[1:]] > stops[ends[:-1]]
    cut_long(words, begins)
    edges = np.searchsorted(starts, bounds)
    for i in range(len(bounds) - 1):
        a, b = edges[i], edges[i + 1]
        first = np.flatnonzero(begins[a:b])
        if b > a and (not len(first) or first[0]):
            first = np.concatenate([[0], first])
        yield words[a:b], np.append(first, b - a), starts[a:b][first] - bounds[i]


def run_ends(first: np.ndarray, sentences: int, words: int) -> np.ndarray:
    """For each sentence that begins a run, the end of its shortest run of at least ``sentences`` sentences and ``words`` words."""
    ends = np.maximum(np.searchsorted(first, first[:-1] + words), np.arange(len(first) - 1) + sentences)
    return ends[ends < len(first)]


def sentence_runs(documents: DataFrame, row_id: str, text: str, sentences: int, words: int) -> DataFrame:
    """Every shortest run: ``id`` and ``content`` of its text, its first sentence ``at``, and two independent hashes of its words, ``hash`` and ``check``."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            which, at, hashes, checks = [], [], [], []
            for i, (hashed, first, _) in enumerate(sentence_starts(batch.column("text"))):
                end = run_ends(first, sentences, words)
                if len(end):
                    which.append(np.full(len(end), i))
                    at.append(np.arange(len(end)))
                    hashes.append(run_hashes(hashed, first[:len(end)], first[end]))
                    checks.append(run_hashes(hashed, first[:len(end)], first[end], _CHECK_STEP) >> np.uint64(32))
            if which:
                rows = pa.array(np.concatenate(which))
                yield pa.record_batch({"id": batch.column("id").take(rows), "content": batch.column("content").take(rows),
                                       "at": pa.array(np.concatenate(at), pa.int32()),
                                       "hash": pa.array(np.concatenate(hashes).view(np.int64)),
                                       "check": pa.array(np.concatenate(checks).astype(np.uint32).view(np.int32))})

    ship_library(documents.sparkSession)
    rows = documents.select(F.col(row_id).cast("long").alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    return rows.mapInArrow(runs, "id long, content long, at int, hash long, check int")


def remove_repeats(documents: DataFrame, row_id: str = "doc_id", text: str = "text", sentences: int = 3, words: int = 25) -> DataFrame:
    """``documents`` without the sentences that any repeated run covers, except at its first occurrence.

    The first occurrence is the one in the lowest ``row_id`` (nulls first), then the
    earliest in the text; a run may also repeat within one document. Adds
    ``n_sentences``, ``n_removed`` (the pieces of long sentences count singly) and ``seen_in``, the sorted ids where the removed runs occur first. Rows
    equal in id and text count as one document and get the same result. Null
    stays null; texts shorter than a run stay as they are; columns named as the results are replaced.
    Words of any length are whole, so a text is cut alike wherever it lies in the table. An empty table gives an empty one.
    """
    documents = documents.drop("n_sentences", "n_removed", "seen_in")
    here = F.struct("id", "content", "at")
    # One shuffle of all runs: a run occurs about once in a text of many, so even one that every text holds is a small part of them.
    same = Window.partitionBy("hash", "check").orderBy("id", "content", "at")
    later = (sentence_runs(documents, row_id, text, sentences, words).withColumn("first", F.first(here).over(same)).where(here != F.col("first"))
             .groupBy("id", "content").agg(F.collect_set("at").alias("__runs"), F.array_sort(F.collect_set("first.id")).alias("seen_in")))

    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            out = []
            for value, spans in zip(texts, found):
                if not value:
                    out.append((value, 0, 0))
                    continue
                (_, first, starts), = sentence_starts(pa.array([value]))
                gone = np.zeros(len(starts), bool)
                if spans is not None:
                    end = run_ends(first, sentences, words)
                    for at in spans:
                        gone[at:end[at]] = True
                if gone.any():
                    raw = value.encode()
                    edges = [*starts.tolist(), len(raw)]
                    edges[0] = 0
                    value = b"".join(raw[a:b] for a, b, g in zip(edges, edges[1:], gone) if not g).decode()
                out.append((value, len(starts), int(gone.sum())))
            yield pd.DataFrame(out, columns=["text", "n_sentences", "n_removed"])

    cleaned = F.pandas_udf(clean, "text string, n_sentences long, n_removed long")(F.col(text), F.col("__runs"))
    # Null ids match as well: the key holds whether there is an id.
    key = lambda i, content: F.struct(F.col(i).isNull().alias("none"), F.coalesce(F.col(i).cast("long"), F.lit(0)).alias("id"), content.alias("content"))
    joined = (documents.withColumn("__key", key(row_id, F.xxhash64(text)))
              .join(later.select(key("id", F.col("content")).alias("__key"), "__runs", "seen_in"), "__key", "left"))
    return (joined.withColumn("__clean", cleaned).withColumn(text, F.col("__clean.text"))
            .withColumns({"n_sentences": F.col("__clean.n_sentences"), "n_removed": F.col("__clean.n_removed"),
                          "seen_in": F.coalesce("seen_in", F.array().cast("array<long>"))})
            .drop("__key", "__runs", "__clean"))
