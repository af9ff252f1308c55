"""Near duplicates by the Jaccard similarity of their word n-grams, with Bayesian pruning of candidate pairs.

Texts that share a band of MinHash values are compared a few values at a time,
and a pair is dropped as soon as it is all but certain to lie below the
threshold. The pairs left tie texts into families, and inside each family all
pairs are verified on the whole n-gram sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import ROW, in_slices, numbered, tasks, text_bytes, written
from pipewright.llm.components import connected_components, local_roots
from pipewright.llm.words import hash_words, marks, mix, shingle_hashes
from pipewright.session import ship_library

HASHES, BAND, STEP = 96, 4, 32


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; a text without words has one for all its bytes, an empty one has none."""
    data, bounds = text_bytes(column)
    words, starts, _ = hash_words(data, *marks(data)[1:])
    edges = np.searchsorted(starts, bounds)
    for i in range(len(bounds) - 1):
        found = np.unique(shingle_hashes(words[edges[i]:edges[i + 1]], size))
        raw = data[bounds[i]:bounds[i + 1] - 1]
        if not len(found) and len(raw):
            found = np.array([int.from_bytes(hashlib.blake2b(raw.tobytes(), digest_size=8).digest(), "little")], np.uint64)
        yield found


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``HASHES`` hash functions over the set."""
    rng = np.random.default_rng(11)
    factors, shifts = rng.integers(0, 1 << 31, (2, HASHES, 1), np.uint32)
    factors = factors * np.uint32(2) + np.uint32(1)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 4096):
        least = np.minimum(least, (x[i:i + 4096] * factors + shifts).min(axis=1))
    return least


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """After each ``STEP`` values, the fewest matches with which a pair stays.

    With a uniform prior, the chance that the similarity reaches ``threshold``
    after k matches in n is the chance of at most k successes in n + 1 trials.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        total, k = 0.0, -1
        while total < tolerance:
            k += 1
            total += math.comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k)
        out.append(k)
    return out


def dealt(members: DataFrame, group: str, item: str, most: int) -> DataFrame:
    """Rows dealt to comparisons of at most ``2 * most`` of a group's rows; adds ``low``, ``high`` and ``own``.

    ``members`` has the group's size in ``count``. A larger group is cut into parts, and every
    two parts meet once, so no task holds a whole large group and no pair is lost.
    """
    parts = F.ceil(F.col("count") / most).cast("int")
    return (members.withColumn("own", F.pmod(F.xxhash64(F.lit(7), item), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "count"))


def pairs_of(own: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one comparison: all pairs of a part, or those between two parts."""
    if low == high:
        return np.triu_indices(len(own), 1)
    a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
    return np.repeat(a, len(b)), np.tile(b, len(a))


def comparisons(table: pa.Table, group: str) -> Iterator[tuple[np.ndarray, int, int]]:
    """Row numbers, low and high of each comparison in a table that holds many."""
    key, low, high = (table.column(c).to_numpy() for c in (group, "low", "high"))
    order = np.lexsort((high, low, key))
    same = np.ones(max(len(order) - 1, 0), bool)
    for x in (key[order], low[order], high[order]):
        same &= x[1:] == x[:-1]
    edges = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(order)]])
    for a, b in zip(edges, edges[1:]):
        yield order[a:b], int(low[order[a]]), int(high[order[a]])


def candidate_links(texts: DataFrame, threshold: float, tolerance: float, most: int = 1_000, bin_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that tie together all texts of which some pair outlasts the comparison of MinHash values."""
    banded = texts.select(ROW, F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").count().where("count > 1")
    members = written(dealt(banded.join(buckets, "band"), "band", ROW, most), "members")
    bins = max(tasks(texts.sparkSession), -(-members.count() // bin_rows))
    fewest = fewest_matches(threshold, tolerance)

    def compare(table: pa.Table) -> pa.Table:
        nodes, at = np.unique(table.column(ROW).to_numpy(), return_inverse=True)
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
        own = table.column("own").to_numpy()
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        waiting, size = [], 0

        def settle() -> None:
            i, j = (np.concatenate(x) for x in zip(*waiting))
            matches = np.zeros(len(i), np.int64)
            for k, least in enumerate(fewest):
                part = slice(k * STEP, (k + 1) * STEP)
                matches += (values[i, part] == values[j, part]).sum(axis=1)
                stay = matches >= least
                i, j, matches = i[stay], j[stay], matches[stay]
            kept.append((at[i], at[j]))

        for rows, low, high in comparisons(table, "band"):
            i, j = pairs_of(own[rows], low, high)
            for k in range(0, len(i), 200_000):
                waiting.append((rows[i[k:k + 200_000]], rows[j[k:k + 200_000]]))
                size += len(waiting[-1][0])
                if size >= 200_000:
                    settle()
                    waiting, size = [], 0
        if waiting:
            settle()
        a, b = (np.concatenate(x) for x in zip(*kept)) if kept else (np.zeros(0, int), np.zeros(0, int))
        root = local_roots(len(nodes), a, b)
        tied = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table({"a": nodes[tied], "b": nodes[root[tied]]})

    return (members.join(texts.select(ROW, "signature"), ROW)
            .groupBy(F.pmod(F.xxhash64("band", "low", "high"), F.lit(bins))).applyInArrow(compare, "a long, b long"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    use = common[column]
    owner, column = owner[use], (np.cumsum(common) - 1)[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, width = np.zeros((len(sets), len(sets)), np.float32), max(64, (4 << 20) // len(sets))
    for first in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), min(width, int(common.sum()) - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    return shared


def verify(table: pa.Table, threshold: float) -> pa.Table:
    """For each text of the comparisons with a partner at ``threshold`` or above: its smallest relative and the copies it links to."""
    nodes, copies, own = (table.column(c).to_numpy() for c in (ROW, "copies", "own"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
    out = [(np.zeros(0, np.int64),) * 3]
    for rows, low, high in comparisons(table, "family"):
        rows = rows[np.unique(nodes[rows], return_index=True)[1]]
        if len(rows) < 2:
            continue
        shared, sizes = shared_counts([sets[r] for r in rows]), np.array([len(sets[r]) for r in rows])
        similar = shared >= threshold * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(similar, False)
        if low != high:
            similar &= own[rows][:, None] != own[rows]
        root = local_roots(len(rows), *np.nonzero(similar))
        linked = np.flatnonzero(similar.any(axis=1))
        out.append((nodes[rows[linked]], nodes[rows[root[linked]]], (similar[linked] * copies[rows]).sum(axis=1)))
    a, b, links = (np.concatenate(x) for x in zip(*out))
    return pa.table({"a": a, "b": b, "links": links.astype(np.int64)})


def near_duplicates(documents: DataFrame, row_id: str = "doc_id", text: str = "text", threshold: float = 0.8, size: int = 5,
                    tolerance: float = 1e-6) -> DataFrame:
    """``row_id``, ``component_id``, ``n_links`` and ``kept`` for every row.

    Two texts are linked where the sets of their runs of ``size`` words (letters and
    digits, A-Z as a-z; in scripts without spaces each character is a word) have a Jaccard similarity of ``threshold`` or more. ``n_links`` counts the
    other rows linked to a row, copies included; ``component_id`` is the lowest id that links lead to, and
    ``kept`` marks the row that has it. ``tolerance`` is the posterior probability below which a pair is dropped.

    Texts of fewer words are one run. Texts without words are linked only to equal ones;
    null and empty texts link with nothing. Null ids rank last. Rows equal in id and text get the same result.
    Words of any length are whole; an empty table gives an empty one.
    """
    ship_library(documents.sparkSession)
    keys = [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]
    rows = documents.select(F.col(row_id).alias("id"), *keys, F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            values = [signature(s) if len(s) else None for s in shingle_sets(batch.column("text"), size)]
            numbers = np.arange(HASHES // BAND, dtype=np.uint64)
            steps = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
            bands = [None if v is None else mix((v.reshape(-1, BAND) * steps).sum(axis=1, dtype=np.uint64) + numbers).view(np.int64) for v in values]
            yield pa.record_batch({**{c: batch.column(c) for c in ("id", "k1", "k2")},
                                   "signature": pa.array([None if v is None else v.astype(np.uint16).tobytes() for v in values], pa.binary()),
                                   "bands": pa.array(bands, pa.list_(pa.int64()))})

    sketches = written(rows.mapInArrow(sketch, f"id {id_type}, k1 long, k2 long, signature binary, bands array<long>"), "sketches")
    texts = numbered(sketches.where("signature is not null").groupBy("k1", "k2").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "texts")

    families = connected_components(candidate_links(texts, threshold, tolerance)).select(F.col("node").alias(ROW), F.col("component").alias("family"))
    relatives = written(families.join(texts.select(ROW, "id", "k1", "k2", "copies"), ROW), "relatives")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), size)], pa.binary())
            yield pa.record_batch({**{c: batch.column(c) for c in (ROW, "family", "copies")}, "shingles": sets})

    # The hint keeps one plan at every size: the few texts with relatives are found by a join on their keys.
    r = relatives.hint("merge").alias("r")
    whole = (rows.alias("d").join(r, (F.col("d.k1") == F.col("r.k1")) & (F.col("d.k2") == F.col("r.k2")) & F.col("d.id").eqNullSafe(F.col("r.id")))
             .select(ROW, "family", "copies", "text").mapInArrow(shingle, f"{ROW} long, family long, copies long, shingles binary"))
    whole = written(whole, "shingles")
    n_bytes = whole.agg(F.sum(F.length("shingles"))).first()[0] or 0
    bins = max(tasks(documents.sparkSession), n_bytes >> 24)
    compared = dealt(whole.join(relatives.groupBy("family").count(), "family"), "family", ROW, 500)
    links = written(compared.groupBy(F.pmod(F.xxhash64("family", "low", "high"), F.lit(bins))).applyInArrow(
        lambda table: verify(table, threshold), "a long, b long, links long"), "links_found")

    first = lambda c: F.min(F.struct(F.col("id").isNull().alias("none"), "id", ROW)).alias(c)
    tied = connected_components(links.select("a", "b")).select(F.col("node").alias(ROW), "component").join(texts.select(ROW, "id"), ROW)
    leaders = tied.select(ROW, "component").join(tied.groupBy("component").agg(first("first")), "component").select(ROW, "first")
    found = (texts.select(ROW, "k1", "k2", "id", "copies").join(links.groupBy(F.col("a").alias(ROW)).agg(F.sum("links").alias("links")), ROW, "left")
             .join(leaders, ROW, "left")
             .select("k1", "k2", F.coalesce("first.id", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce(F.col(f"first.{ROW}") == F.col(ROW), F.lit(True)).alias("leads")))
    single = F.col("signature").isNull()
    out = sketches.select("id", "k1", "k2", single.alias("single")).join(found, ["k1", "k2"], "left")
    component = F.when(F.col("single"), F.col("id")).otherwise(F.col("component_id"))
    kept: Column = F.col("single") | (F.col("leads") & F.col("id").eqNullSafe(F.col("component_id")))
    return out.select(F.col("id").alias(row_id), component.alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), kept.alias("kept"), "k1", "k2")


def keep_one(documents: DataFrame, row_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``documents`` with one row of each group of near duplicates; arguments as in ``near_duplicates``."""
    kept = near_duplicates(documents, row_id, text, **options).where("kept").select(F.col(row_id).alias("__id"), "k1", "k2").distinct()
    keyed = documents.withColumns({"__k1": F.xxhash64(text), "__k2": F.xxhash64(F.lit(1), text)})
    chosen = keyed.join(kept, (F.col("__k1") == F.col("k1")) & (F.col("__k2") == F.col("k2")) & F.col(row_id).eqNullSafe(F.col("__id")), "left_semi")
    empty = F.coalesce(F.length(text), F.lit(0)) == 0
    return (chosen.where(~empty).dropDuplicates(["__k1", "__k2", row_id]).unionByName(keyed.where(empty)).drop("__k1", "__k2"))
