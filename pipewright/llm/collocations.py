"""Phrases whose words occur together more often than apart, for every language.

Only the longest window at each word is counted, padded at the end of its piece of
text; ROLLUP over the window's words sums the counts of all shorter phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewright.llm.common import in_slices, text_bytes, written
from pipewright.llm.words import mix
from pipewright.session import ship_library

LONGEST = 4
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

_BLOCK = 2 << 20
_FILTER_BITS = 1 << 26


def _blocks(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of blocks of about 2 MB that end where a piece ends."""
    at = 0
    while at < len(data):
        stop = min(at + _BLOCK, len(data))
        if stop < len(data):
            inside = np.flatnonzero(ends[data[at:stop]])
            stop = at + int(inside[-1]) + 1 if len(inside) else stop + int(np.argmax(ends[data[stop:]])) + 1
        yield at, stop
        at = stop


_KINDS = np.zeros(256, np.uint8)
_KINDS[list(BLANKS)], _KINDS[list(ENDS)] = 1, 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _split(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Start, code and distinct values of the words in UTF-8 bytes, and whether each is followed by another of its piece."""
    kinds = _KINDS[text]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], kinds == 0, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[text[kinds == 0]])).dictionary_encode()
    piece = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    return starts, words.indices.to_numpy().astype(np.int64), words.dictionary, piece[1:] == piece[:-1]


def _word_runs(batches: Iterator[pa.RecordBatch]):
    """Per block of text: language and word codes with what they stand for, and hashes of each word and of it with its successor.

    ``follows[i]`` tells whether word i + 1 continues the piece of word i.
    """
    for batch in in_slices(batches, "text", _BLOCK):
        langs = batch.column("lang").dictionary_encode()
        lang_hashes = pd.util.hash_array(np.array(langs.dictionary.to_pylist(), object), categorize=False)
        data, bounds = text_bytes(batch.column("text"))
        for at, stop in _blocks(data, _KINDS == 2):
            starts, codes, words, follows = _split(data[at:stop])
            if not len(codes):
                continue
            lang = langs.indices.to_numpy()[np.searchsorted(bounds, starts + at, "right") - 1].astype(np.int64)
            hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes]
            single = mix(hashes + lang_hashes[lang])
            yield langs.dictionary, lang, words, codes, follows, single, mix(single[:-1] + hashes[1:])


def _set(runs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of ``hashes`` are set in the filter ``runs``."""
    bits = (hashes >> np.uint64(16)) % np.uint64(_FILTER_BITS)
    return (runs[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _triples(pairs: np.ndarray) -> np.ndarray:
    return mix(pairs[:-1] * np.uint64(3) + pairs[1:])


def frequent_runs(documents: DataFrame, min_count: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """A bit per hash of a run of words: unset where it occurs less than ``min_count`` times.

    Runs are single words and pairs of neighbours or, given their filter as ``shorter``,
    triples of which both pairs are frequent. The filter has a fixed size. The more it
    holds, the fewer windows it shortens; phrases that reach ``min_count`` are never affected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, follows, single, pairs in _word_runs(batches):
            if shared.value is None:
                runs = np.concatenate([single, pairs[follows]])
            else:
                linked = follows & _set(shared.value, pairs)
                runs = _triples(pairs)[linked[:-1] & linked[1:]]
            slots, n = np.unique(runs >> np.uint64(16), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(n)], names=["run", "n"])

    bit = F.pmod("run", F.lit(_FILTER_BITS)) + 1
    buckets = (documents.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
               .groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    filled = np.zeros((_FILTER_BITS // 32768, 4096), np.uint8)
    for row in buckets.collect():
        filled[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return filled.ravel()


def count_phrases(documents: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``w1`` to ``w4`` and ``n`` for all phrases of 1 to 4 words that occur ``min_count`` times or more.

    A row without words counts all words of a language.
    """
    spark = documents.sparkSession
    short = frequent_runs(documents, min_count)
    shared = spark.sparkContext.broadcast(short | frequent_runs(documents, min_count, short))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, lang, words, codes, follows, single, pairs in _word_runs(batches):
            linked, lead = follows & _set(shared.value, pairs), _set(shared.value, single)
            tripled = linked[:-1] & linked[1:] & _set(shared.value, _triples(pairs))
            columns = [np.where(lead, codes, -1)]  # rare words are in no phrase sought, but count among all words
            key = pd.factorize(lang * (len(words) + 1) + columns[0] + 1)[0]
            for k in range(1, LONGEST):
                longer = linked if k == 1 else tripled[k - 2:]
                lead = lead & np.concatenate([longer, np.zeros(len(codes) - len(longer), bool)])
                columns.append(np.where(lead, np.concatenate([codes[k:], codes[:k]]), -1))
                key = pd.factorize(key * (len(words) + 1) + columns[-1] + 1)[0]
            first = np.empty(key.max() + 1, np.int64)
            first[key[::-1]] = np.arange(len(key))[::-1]
            taken = [words.take(pa.array(c[first], mask=c[first] < 0)).cast(pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(lang[first])), *taken, pa.array(np.bincount(key))], names=["lang", *WORDS, "n"])

    counted = documents.mapInArrow(windows, ", ".join(f"{c} string" for c in ["lang", *WORDS]) + ", n long")
    level = F.col("__level")
    # ROLLUP repeats a phrase for every padded word after it: keep the group that ends with a word.
    whole = level == 2 ** LONGEST - 1
    for k, word in enumerate(WORDS, 1):
        whole = whole | (level == 2 ** (LONGEST - k) - 1) & F.col(word).isNotNull()
    return (counted.rollup("lang", *WORDS).agg(F.grouping_id().alias("__level"), F.sum("n").alias("n"))
            .where(whole & ((F.col("n") >= min_count) | F.col("w1").isNull())).drop("__level"))


def mine_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, covered_percent: int = 80,
                 most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of 2 to 4 words in each language, with their counts.

    Texts are split at punctuation and line ends into pieces and these at blanks
    into words; A-Z count as a-z. ``a`` counts a phrase of at least ``min_count``
    occurrences, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of
    the language; ``score`` is 2,000,000 a / (l + r), rounded down. Phrases that
    mostly (``covered_percent``) occur inside one longer phrase are left out. Ties go to
    the more frequent phrase, then to the smaller in byte order. Null texts count
    as empty and null languages as ``und``; repeated rows count each time; very long
    texts are read block by block; no documents give no phrases.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = written(count_phrases(rows, min_count), "phrases")
    totals = counts.where("w1 IS NULL").select("lang", F.col("n").alias("n_words"))
    phrases = counts.where("w1 IS NOT NULL").select("lang", F.array_compact(F.array(*WORDS)).alias("words"), "n")
    phrases = phrases.withColumns({"phrase": F.array_join("words", " "), "size": F.size("words")})
    candidates = phrases.where("size >= 2")

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    known = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "n", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
            .join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]))
    score = F.expr("CAST(n AS DECIMAL(19, 0)) * 2000000 div (l + r)")
    scored = cuts.groupBy("lang", "phrase").agg(F.max("n").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = (candidates.where("size >= 3").withColumn("width", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)))
             .groupBy("lang", part(F.col("at"), F.col("width")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * covered_percent))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("n_words").alias("n"), "cut.score"))
