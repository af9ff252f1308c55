"""Language-model scores of texts by logistic context mixing.

A word is coded bit by bit. For each bit several predictors look up what
followed their context in the training words: the last one to four bytes, or
the whole word so far. Their log-odds are summed with weights that a gate picks
by how much the long contexts have seen; the weights are learned online, and a
last table corrects the mixed probability. Within a document the words so far
adapt the prediction of the next one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import ROW, numbered, sum_vectors, written
from pipewright.llm.words import mix, powers_of
from pipewright.session import ship_library

# Contexts of one to four bytes, and the whole word so far; each table has this many slots per byte of the distinct words, up to its largest size.
TABLES, SLOTS = 5, 6
LARGEST = [1 << 17, 1 << 20, 1 << 21, 1 << 22, 1 << 25]
# Distinct words that are scored together, and of which the bits are held at once.
GROUP_WORDS, PART_BYTES = 25_000, 60_000
LEVELS = np.array([1, 2, 5, 17, 257])
CHUNK, BUCKETS, GATES = 1 << 16, 33, (len(LEVELS) + 1) ** 2
_BASE = 0xD1342543DE82EF95
# A slot holds two counts in a byte each: exact up to 100, then in steps of an eighth.
_COUNTS = np.concatenate([np.arange(101), 100 * 1.125 ** np.arange(1, 156)])
_ODDS = np.log((_COUNTS + 0.02) / (_COUNTS[:, None] + 0.02)).astype(np.float32).ravel()
# The same counts with one zero (first half) or one (second half) taken out, where it is large enough to matter.
_PAIRS = np.arange(1 << 16)
_LESS = np.concatenate([_PAIRS - np.where((c > 0) & (c <= 100), step, 0) for c, step in ((_PAIRS >> 8, 256), (_PAIRS & 255, 1))]).astype(np.uint16)
_LEVEL = np.searchsorted(LEVELS, _COUNTS + _COUNTS[:, None], side="right").astype(np.uint8).ravel()


def packed_counts(counts: np.ndarray) -> np.ndarray:
    """Alternating counts of zeros and ones as one 16-bit number per slot, an index into ``_ODDS`` and ``_LEVEL``."""
    codes = np.searchsorted((_COUNTS[1:] + _COUNTS[:-1]) / 2, counts).astype(np.uint16)
    return codes[::2] * np.uint16(256) + codes[1::2]


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z as a-z; the end of the text is coded as an empty word."""
    return (text or b"").lower().split()


def in_parts(words: list[bytes], most: int = 100_000) -> Iterator[slice]:
    """Slices of words with about ``most`` bytes each."""
    start, total = 0, 0
    for i, w in enumerate(words):
        total += len(w) + 1
        if total >= most:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(words):
        yield slice(start, len(words))


def byte_contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The bytes of the words and the space after each, their words, and the hash of each one's context in every table."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    word = np.repeat(np.arange(len(words)), ends - starts + 1)
    at = np.arange(len(data)) - starts[word]
    contexts, context = [], np.zeros(len(data), np.uint64)
    for k in range(1, TABLES):
        before = np.zeros(len(data), np.uint64)
        before[k:] = data[:-k]
        context = context * np.uint64(257) + np.where(at >= k, before + np.uint64(1), np.uint64(0))
        contexts.append(context)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers_of(_BASE, len(data))[:-1])])
    contexts.append((sums[:-1] - sums[starts[word]]) * powers_of(pow(_BASE, -1, 1 << 64), len(data))[starts[word]] + at.astype(np.uint64))
    return data, word, [mix(c * np.uint64(_BASE) + np.uint64(i)) for i, c in enumerate(contexts)]


def coded_bits(words: list[bytes], sizes: list[int], which: range = range(TABLES)) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For every bit of the words and the space after each: its slot in the tables ``which``, its value, and its word."""
    data, word, contexts = byte_contexts(words)
    shift = np.arange(8)
    node = ((data[:, None].astype(np.uint64) | np.uint64(256)) >> (8 - shift).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    bit = (data[:, None] >> (7 - shift)) & 1
    half = np.uint64(32)
    slots = [((((contexts[k][:, None] ^ node) * np.uint64(0xC2B2AE3D27D4EB4F)) >> half) * np.uint64(sizes[k]) >> half).astype(np.int64).ravel() for k in which]
    return slots, bit.ravel().astype(np.int64), np.repeat(word, 8)


def tabulate(words: list[bytes], counts: np.ndarray, tables: list[np.ndarray]) -> None:
    """Add the words' bits, each as often as its word occurs, to the tables of short contexts."""
    sizes = [len(t) // 2 for t in tables]
    for part in in_parts(words):
        slots, bit, word = coded_bits(words[part], sizes, range(len(tables)))
        often = counts[part].astype(float)[word]
        for table, s in zip(tables, slots):
            np.add.at(table, 2 * s + bit, often)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def slots_for(n_bytes: int, table: int) -> int:
    return min(LARGEST[table], max(1 << 16 if table < TABLES - 1 else 1 << 10, SLOTS * n_bytes))


def whole_table(words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Packed bit counts after every beginning of the words, each counted as often as it occurs."""
    met = np.flatnonzero(counts)
    words, counts = [words[i] for i in met], counts[met]
    size = slots_for(sum(map(len, words)) + len(words), TABLES - 1)
    total = np.zeros(2 * size, np.float32)
    for part in in_parts(words, PART_BYTES):
        (slots,), bit, word = coded_bits(words[part], [0] * (TABLES - 1) + [size], range(TABLES - 1, TABLES))
        np.add.at(total, 2 * slots + bit, counts[part].astype(np.float32)[word])
    return np.concatenate([packed_counts(total[i:i + (1 << 20)]) for i in range(0, len(total), 1 << 20)])


def bit_counts(words: list[bytes], tables: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For every bit of the words: its packed counts in all tables, its value, and its word.

    The last table knows only words with the same first four bytes; up to there the longest short context is the whole beginning.
    """
    slots, bit, word = coded_bits(words, [len(t) for t in tables])
    packed = [t[s] for t, s in zip(tables, slots)]
    sizes = np.bincount(word)
    early = np.arange(len(word)) - (np.cumsum(sizes) - sizes)[word] < 8 * (TABLES - 1)
    packed[-1] = np.where(early, packed[-2], packed[-1])
    return packed, bit, word


def gates(packed: list[np.ndarray]) -> np.ndarray:
    return _LEVEL[packed[-1]].astype(np.int64) * (len(LEVELS) + 1) + _LEVEL[packed[-2]]


def mixed(x: list[np.ndarray], gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = weights[:, -1][gate]
    for k, odds in enumerate(x):
        total += weights[:, k][gate] * odds
    return np.clip(total, -16, 16, out=total)


def learn(words: list[bytes], counts: np.ndarray, tables: list[np.ndarray], steps: int = 200, batch: int = 1 << 14,
          rate: float = 0.05) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mixing weights from all words, each weighing as often as it occurs; how much each gate saw; and what followed each mixed value."""
    weights, squares = np.full((GATES, TABLES + 1), 0.3, np.float32), np.full((GATES, TABLES + 1), 1e-3)
    seen, hits = np.zeros(GATES), np.zeros((GATES * BUCKETS, 2))
    order = np.random.default_rng(9).permutation(len(words))
    words, counts = [words[i] for i in order], counts[order].astype(float)
    repeats = max(1, steps * batch // (8 * (sum(map(len, words)) + len(words))))
    for part in in_parts(words, PART_BYTES):
        packed, bit, word = bit_counts(words[part], tables)
        packed = [_LESS[(bit << 16) + p] for p in packed]
        gate, often, x = gates(packed), counts[part][word], [_ODDS[p] for p in packed]
        for at in range(0, len(bit) * repeats, batch):
            cut = slice(at % len(bit), at % len(bit) + batch)
            g, values = gate[cut], [o[cut] for o in x]
            slope = often[cut] * (sigmoid(mixed(values, g, weights)) - bit[cut])
            slope = np.stack([np.bincount(g, slope * v, GATES) for v in [*values, 1.0]], axis=1)
            slope /= np.maximum(np.bincount(g, often[cut], GATES), 1)[:, None]
            squares += slope * slope
            weights -= (rate * slope / np.sqrt(squares)).astype(np.float32)
        seen += np.bincount(gate, often, GATES)
        place = gate * BUCKETS + np.rint(mixed(x, gate, weights) + 16).astype(np.int64)
        hits += np.bincount(2 * place + bit, often, hits.size).reshape(hits.shape)
    return weights, seen, hits


@dataclass
class TextModel:
    """Packed bit counts of short contexts, the counts of all words, mixing weights per gate, and the last correction."""
    tables: list[np.ndarray]
    train_tokens: int
    distinct: int
    word_counts: DataFrame
    weights: np.ndarray
    hits: np.ndarray
    common_words: int

    def log10_words(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word and the space after it."""
        frame = self.word_counts.sparkSession.createDataFrame([(w,) for w in set(words)], "word binary")
        found = {bytes(r["word"]): r["log10"] for r in score_words(frame, self).collect()}
        return np.array([found[w] for w in words])


def count_words(texts: DataFrame, most: int = 300_000) -> DataFrame:
    """``word`` and ``n`` over all rows of a binary column ``text``; the empty word counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        as_batch = lambda: pa.record_batch({"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})
        for batch in batches:
            for text in batch.column("text"):
                found.update(tokens_of(text.as_py()))
                found[b""] += 1
                if len(found) > most:
                    yield as_batch()
                    found.clear()
        yield as_batch()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def with_alike(words: DataFrame, distinct: int, use: Callable[[list[bytes], np.ndarray, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``use`` on groups of words, with their counts ``n``, that hold all words with the same first four bytes."""
    groups = max(1, -(-distinct // GROUP_WORDS))

    def in_order(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")
        return use(table.column("word").to_pylist(), table.column("n").to_numpy(), table)

    grouped = words.withColumn("group", F.pmod(F.xxhash64(F.substring("word", 1, TABLES - 1)), F.lit(groups)).cast("int"))
    return grouped.repartition(groups, "group").groupBy("group").applyInArrow(in_order, schema)


def score_words(words: DataFrame, model: TextModel) -> DataFrame:
    """``word``, its training count ``n`` and the model's ``log10`` probability, for each distinct ``word``."""
    shared = words.sparkSession.sparkContext.broadcast((model.tables, model.weights, model.hits))

    def score(words: list[bytes], n: np.ndarray, table: pa.Table) -> pa.Table:
        short, weights, hits = shared.value
        tables, total = [*short, whole_table(words, n)], hits.sum(axis=1)
        asked = table.column("asked").to_numpy()
        wanted = [words[i] for i in np.flatnonzero(asked)]
        out = np.zeros(len(wanted))
        for part in in_parts(wanted, 50_000):
            packed, bit, word = bit_counts(wanted[part], tables)
            gate = gates(packed)
            odds = mixed([_ODDS[p] for p in packed], gate, weights)
            place = gate * BUCKETS + np.rint(odds + 16).astype(np.int64)
            p = np.clip((hits[:, 1][place] + 50 * sigmoid(odds)) / (total[place] + 50), 1e-6, 1 - 1e-6)
            out[part] = np.bincount(word, np.log10(np.where(bit == 1, p, 1 - p)))
        return pa.table({"word": pa.array(wanted, pa.binary()), "n": pa.array(n[asked > 0], pa.int64()), "log10": pa.array(out)})

    both = (model.word_counts.select("word", "n", F.lit(0).alias("asked")).unionByName(words.select("word", F.lit(0).cast("long").alias("n"), F.lit(1).alias("asked")))
            .groupBy("word").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")))
    return with_alike(both, model.distinct, score, "word binary, n long, log10 double")


def fit_text_model(documents: DataFrame, text: str = "text", common_words: int = 100_000, task_words: int = 1_000_000) -> TextModel:
    """Learn from all texts of ``documents``; null counts as empty.

    Every word of the corpus, as often as it occurs, enters all contexts, the mixing
    weights and the correction. Weights are learned in groups of words and averaged by what each group saw.
    When texts are scored, the ``common_words`` most frequent words are looked up in memory and others joined.
    """
    ship_library(documents.sparkSession)
    counts = written(count_words(documents.select(F.col(text).cast("binary").alias("text"))), "word_counts")
    total, distinct, n_bytes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()
    sizes = [2 * slots_for(n_bytes, k) for k in range(TABLES - 1)]
    edges = np.concatenate([[0], np.cumsum(sizes)])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        whole = np.zeros(edges[-1])
        for batch in batches:
            tabulate(batch.column("word").to_pylist(), batch.column("n").to_numpy(), [whole[a:b] for a, b in zip(edges, edges[1:])])
        for i in range(0, len(whole), CHUNK):
            if whole[i:i + CHUNK].any():
                yield pa.record_batch({"slot": pa.array([i // CHUNK], pa.int32()), "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                       "payload": pa.array([whole[i:i + CHUNK].astype(np.float32).tobytes()], pa.binary())})

    parts = counts.coalesce(max(1, -(-distinct // task_words))).mapInArrow(contexts, "slot int, part int, payload binary")
    short = np.zeros(int(edges[-1]) // 2, np.uint16)
    for r in sum_vectors(parts, "float32").toLocalIterator():
        values = packed_counts(np.frombuffer(r["payload"], np.float32))
        short[r["slot"] * CHUNK // 2:r["slot"] * CHUNK // 2 + len(values)] = values
    tables = [short[a // 2:b // 2] for a, b in zip(edges, edges[1:])]
    shared = documents.sparkSession.sparkContext.broadcast(tables)

    def weigh(words: list[bytes], n: np.ndarray, table: pa.Table) -> pa.Table:
        weights, seen, hits = learn(words, n, [*shared.value, whole_table(words, n)])
        found = np.concatenate([(weights * seen[:, None]).ravel(), seen, hits.ravel()])
        return pa.table({"slot": pa.array([0], pa.int32()), "part": table.column("group")[:1], "payload": pa.array([found.tobytes()], pa.binary())})

    learned = sum_vectors(with_alike(counts, distinct, weigh, "slot int, part int, payload binary"), "float64").collect()
    found = np.frombuffer(learned[0]["payload"]) if learned else np.zeros(GATES * (TABLES + 2 + 2 * BUCKETS))
    weights, seen, hits = np.split(found, [GATES * (TABLES + 1), GATES * (TABLES + 2)])
    weights = np.where(seen[:, None] > 0, weights.reshape(GATES, -1) / np.maximum(seen, 1)[:, None], 0.3)
    return TextModel(tables, total, distinct, counts, weights.astype(np.float32), hits.reshape(-1, 2), common_words)


def repeated(numbers: np.ndarray, log10: np.ndarray, prior: float) -> float:
    """Sum of log10(earlier + prior * p) over words: how often each came earlier in its document, and its probability in the model."""
    if not len(numbers):
        return 0.0
    order = np.argsort(numbers, kind="stable")
    same = numbers[order]
    first = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
    earlier = np.empty(len(numbers), np.int64)
    earlier[order] = np.arange(len(numbers)) - np.repeat(first, np.diff(np.append(first, len(numbers))))
    new = math.log10(prior) + log10
    return float(np.where(earlier > 0, np.log10(earlier + 10.0 ** np.maximum(new, -300)), new).sum())


def score_texts(documents: DataFrame, model: TextModel, text: str = "text", prior: float = 1_000.0) -> DataFrame:
    """``documents`` without the text, with the scores of each whole text.

    ``score`` is the model's log10 probability of the text's words and its end,
    ``bits_per_byte`` the same per byte of the words and the spaces after them. Each word is predicted from its earlier
    share in the text and the model, which weighs as ``prior`` words. ``base_score`` takes each word by its
    training count alone, with one added; ``n_tokens`` counts words and the end, ``n_known`` those met in training,
    ``train_tokens`` all tokens learned from. Null and empty texts are just an end. Rows stay as they are; columns
    named as the results are replaced.
    """
    spark = documents.sparkSession
    ship_library(spark)
    asked = count_words(documents.select(F.col(text).cast("binary").alias("text"))).select("word")
    words = written(score_words(asked, model), "word_scores")
    common = words.orderBy(F.desc("n"), "word").limit(model.common_words).toPandas()
    shared = spark.sparkContext.broadcast((common["word"].map(bytes).tolist(), common["n"].to_numpy(np.int64), common["log10"].to_numpy(float)))
    cached: list = []

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, count, log10 = shared.value
        if not cached:
            cached.append({w: i for i, w in enumerate(names)})
        number = cached[0]
        for batch in batches:
            out = []
            for value in batch:
                tokens = [*tokens_of(value), b""]
                found = np.fromiter((number.get(w, -1) for w in tokens), np.int64, len(tokens))
                others = Counter(tokens[i] for i in np.flatnonzero(found < 0))
                found = found[found >= 0]
                total = repeated(found, log10[found], prior) - np.log10(np.arange(len(tokens)) + prior).sum()
                out.append((len(tokens), sum(map(len, tokens), len(tokens)), int((count[found] > 0).sum()), float(np.log10(count[found] + 1).sum()), total,
                            [{"word": w, "m": m} for w, m in others.items()]))
            yield pd.DataFrame(out, columns=["n_tokens", "n_bytes", "found", "logs", "score", "others"])

    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    kind = "n_tokens long, n_bytes long, found long, logs double, score double, others array<struct<word: binary, m: long>>"
    scored = numbered(documents.drop(*results).withColumn("__s", F.pandas_udf(score, kind)(F.col(text).cast("binary"))).drop(text), "scores")
    # Rare words are too many to send everywhere: their counts and probabilities come by a join.
    new = F.col("log10") + math.log10(prior)
    again = F.when(F.col("m") > 1, F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("m") - 1), F.lit(0.0), lambda s, j: s + F.log10(j + F.pow(F.lit(10.0), new)))).otherwise(0.0)
    rare = (scored.select(ROW, F.inline("__s.others")).join(words, "word")
            .groupBy(ROW).agg(F.sum(F.when(F.col("n") > 0, F.col("m")).otherwise(0)).alias("__rare"),
                              F.sum(F.col("m") * F.log10(F.col("n") + 1)).alias("__logs"), F.sum(new + again).alias("__new")))
    log_total = math.log10(model.train_tokens + model.distinct + 1)
    total = F.col("__s.score") + F.coalesce("__new", F.lit(0.0))
    return (scored.join(rare, ROW, "left").withColumns({
        "n_tokens": F.col("__s.n_tokens"), "n_known": F.col("__s.found") + F.coalesce("__rare", F.lit(0)), "train_tokens": F.lit(model.train_tokens).cast("long"),
        "base_score": F.col("__s.logs") + F.coalesce("__logs", F.lit(0.0)) - F.col("__s.n_tokens") * log_total,
        "score": total, "bits_per_byte": -total / math.log10(2) / F.col("__s.n_bytes")}).drop(ROW, "__s", "__rare", "__logs", "__new"))
