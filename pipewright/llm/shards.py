"""Shards of nearly equal bytes by a histogram sort.

Rows are ordered by a hash of their content. The boundaries between shards are
found by counting the bytes below candidate keys, again and again within the
ranges that still hold a boundary; the rows themselves are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewright.llm.common import written

KEY_BITS, STEP_BITS = 60, 10


def find_splitters(sizes: DataFrame, targets: list[int], tolerance: int) -> list[int]:
    """For each target the key below which about so many bytes lie, within ``tolerance`` where keys allow it.

    ``sizes`` has ``key`` (0 to 2^60) and ``size``. Each round counts the bytes in
    1,024 parts of every open range, so six rounds reach single keys and the
    driver sees at most 1,024 sums per target and round.
    """
    found: dict[int, int] = {}
    open_ranges = {0: (0, list(range(len(targets))))}  # first key -> bytes below it, its targets
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        prefix = F.shiftright("key", shift + STEP_BITS)
        rows = sizes if shift + STEP_BITS == KEY_BITS else sizes.where(prefix.isin([k >> (shift + STEP_BITS) for k in open_ranges]))
        counts = {r["part"]: r["bytes"] for r in rows.groupBy(F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("bytes")).collect()}
        following: dict[int, tuple[int, list[int]]] = {}
        for first, (below, wanted) in open_ranges.items():
            parts = sorted(p for p in counts if p >> STEP_BITS == first >> (shift + STEP_BITS))
            for t in wanted:
                total = below
                for p in parts:
                    if total + counts[p] >= targets[t]:
                        break
                    total += counts[p]
                else:
                    found[t] = first + (1 << (shift + STEP_BITS))
                    continue
                low, high = targets[t] - total, total + counts[p] - targets[t]
                if min(low, high) <= tolerance or shift == 0:
                    found[t] = (p if low <= high else p + 1) << shift
                else:
                    following.setdefault(p << shift, (total, []))[1].append(t)
        open_ranges = following
        if not open_ranges:
            break
    return [found[t] for t in range(len(targets))]


def shard_by_bytes(rows: DataFrame, n_shards: int, size: str, content: str, row_id: str,
                   tolerance: float = 0.0005, range_bytes: int = 64 << 20) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards - 1``) and ``slot``, the place in the shard from 0.

    Shards hold nearly the same sum of ``size``. Rows with equal ``content`` lie
    side by side, so they share a shard unless a boundary has to pass between
    them; among them ``row_id`` decides. Only rows equal in both columns are never
    parted. ``tolerance`` is a share of a shard. Each shard is numbered in ranges of about
    ``range_bytes``, so no task sorts a whole shard. Nulls hash as any other
    value; an empty table gives an empty result; columns named ``shard`` or
    ``slot`` are replaced.
    """
    key = F.shiftleft(F.pmod(F.xxhash64(content), F.lit(1 << 36)), 24) + F.pmod(F.xxhash64(F.lit(7), F.col(row_id)), F.lit(1 << 24))
    keyed = written(rows.drop("shard", "slot").withColumn("key", key).withColumn("__size", F.col(size).cast("long")), "keyed")
    total = keyed.agg(F.sum("__size")).first()[0] or 0
    per_shard = max(1, min(-(-total // n_shards // range_bytes), 4096))
    n_ranges = n_shards * per_shard
    sizes = keyed.select("key", F.col("__size").alias("size"))
    ends = find_splitters(sizes, [total * i // n_shards for i in range(1, n_shards)], int(tolerance * total / n_shards))
    bounds = sorted([0, *ends])
    if per_shard > 1:
        inner = find_splitters(sizes, [total * i // n_ranges for i in range(1, n_ranges) if i % per_shard], total // n_ranges // 4)
        bounds = sorted({*bounds, *inner})
    # Ranges and their shards: one row per boundary, however large the input.
    spark = rows.sparkSession
    placed = keyed.withColumn("__range", _range_of(F.col("key"), bounds)) if len(bounds) > 1 else keyed.withColumn("__range", F.lit(0))
    counts = {r["__range"]: r["count"] for r in placed.groupBy("__range").count().collect()}
    info, shard, slot = [], 0, 0
    for i, b in enumerate(bounds):
        now = sum(e <= b for e in ends)
        slot = 0 if now != shard else slot
        shard = now
        info.append((i, shard, slot))
        slot += counts.get(i, 0)
    table = F.broadcast(spark.createDataFrame(info, "__range int, shard int, __before long"))
    order = Window.partitionBy("__range").orderBy("key", F.col(row_id), F.col(content))
    return (placed.join(table, "__range").withColumn("slot", F.col("__before") + F.row_number().over(order) - 1)
            .drop("__range", "__before", "__size", "key"))


def _range_of(key, bounds: list[int]):
    """Index of the last bound that is not above ``key``, by halving."""
    def search(low: int, high: int):
        if high - low == 1:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < bounds[middle], search(low, middle)).otherwise(search(middle, high))
    return search(0, len(bounds))
