"""Exact order statistics without sorting or collecting a whole column.

Finding the value at a given rank (for exact quantiles, exact-size splits
and fold boundaries) is done by histogram refinement: one aggregation counts
values per equal-width bucket of the current value range, the bucket holding
the wanted rank becomes the next range, and so on.  Targets whose ranks fall
in the same range share one histogram.  Only the bucket counts (a few
thousand rows per range) reach the driver, and the last, small bucket (at
most ``COLLECT_LIMIT`` values) is read to finish exactly.  Each
level is a map-side-combined ``groupBy`` with no single-partition window and
no per-group buffer of distinct values, so it holds at any table size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
COLLECT_LIMIT = 20_000


@dataclass
class _Target:
    name: str
    rank: int
    lo: float
    hi: float
    below: int = 0
    chain: list = field(default_factory=list)   # (lo, width, bucket) per level
    value: float | None = None
    value_below: int | None = None


def _bucket(x: Column, lo: float, width: float) -> Column:
    if width <= 0:
        return F.lit(0)
    raw = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(BUCKETS - 1))


def _in_chain(x: Column, chain: list) -> Column:
    cond = x.isNotNull()
    for lo, width, j in chain:
        cond = cond & (_bucket(x, lo, width) == F.lit(j))
    return cond


def _width(lo: float, hi: float) -> float:
    return (hi - lo) / BUCKETS if hi > lo else 0.0


def column_extents(df: DataFrame, values: dict[str, Column]) -> dict[str, tuple[int, float | None, float | None]]:
    """(count, min, max) of the non-null values of each expression, in one pass."""
    aggs = []
    for i, (_, expr) in enumerate(values.items()):
        x = expr.cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return {name: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, name in enumerate(values)}


def order_statistics(df: DataFrame, values: dict[str, Column], ranks: dict[str, list[int]],
                     extents: dict | None = None) -> dict[tuple[str, int], tuple[float, int]]:
    """Value at each 0-based ``rank`` of each expression's non-null values.

    Returns ``{(name, rank): (value, below)}`` where ``below`` counts the
    values strictly smaller than ``value``.
    """
    extents = extents or column_extents(df, values)
    targets: list[_Target] = []
    for name, wanted in ranks.items():
        n, lo, hi = extents[name]
        for r in sorted(set(wanted)):
            if not 0 <= r < n:
                raise ValueError(f"rank {r} outside 0..{n - 1} for {name}")
            targets.append(_Target(name, r, lo, hi))
    active = [t for t in targets]
    for t in active:
        if t.lo == t.hi:
            t.value, t.value_below = t.lo, 0
    active = [t for t in active if t.value is None]
    to_collect: list[_Target] = []
    while active:
        # One pass: bucket counts, minima and maxima per distinct current range;
        # targets of the same column whose ranks fall in the same range share it.
        groups: dict[tuple, int] = {}
        for t in active:
            groups.setdefault((t.name, tuple(t.chain), t.lo, t.hi), len(groups))
        exprs = []
        for (name, chain, lo, hi), gi in groups.items():
            x = values[name].cast("double")
            b = F.when(_in_chain(x, list(chain)), _bucket(x, lo, _width(lo, hi)))
            exprs.append(F.struct(F.lit(gi).alias("t"), b.alias("b"), x.alias("x")))
        long = (df.select(F.explode(F.array(*exprs)).alias("s"))
                .select("s.t", "s.b", "s.x").where(F.col("b").isNotNull()))
        hist = (long.groupBy("t", "b")
                .agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
                .collect())
        per_group: dict[int, list] = {}
        for row in hist:
            per_group.setdefault(row["t"], []).append(row)
        for rows in per_group.values():
            rows.sort(key=lambda r: r["b"])
        still = []
        for t in active:
            rows = per_group.get(groups[(t.name, tuple(t.chain), t.lo, t.hi)], [])
            cum = t.below
            for row in rows:
                if cum + row["n"] > t.rank:
                    break
                cum += row["n"]
            else:
                raise RuntimeError("rank not found in histogram")
            t.below = cum
            t.chain = t.chain + [(t.lo, _width(t.lo, t.hi), row["b"])]
            t.lo, t.hi = row["lo"], row["hi"]
            if t.lo == t.hi:
                t.value, t.value_below = t.lo, t.below
            elif row["n"] <= COLLECT_LIMIT:
                to_collect.append(t)
            else:
                still.append(t)
        active = still
    if to_collect:
        groups = {}
        for t in to_collect:
            groups.setdefault((t.name, tuple(t.chain)), len(groups))
        exprs = []
        for (name, chain), gi in groups.items():
            x = values[name].cast("double")
            exprs.append(F.struct(F.lit(gi).alias("t"), F.when(_in_chain(x, list(chain)), x).alias("x")))
        rows = (df.select(F.explode(F.array(*exprs)).alias("s")).select("s.t", "s.x")
                .where(F.col("x").isNotNull()).collect())
        got: dict[int, list[float]] = {}
        for row in rows:
            got.setdefault(row["t"], []).append(row["x"])
        for vals in got.values():
            vals.sort()
        for t in to_collect:
            vals = got.get(groups[(t.name, tuple(t.chain))], [])
            v = vals[t.rank - t.below]
            t.value_below = t.below + sum(1 for x in vals if x < v)
            t.value = v
    return {(t.name, t.rank): (t.value, t.value_below) for t in targets}


def exact_quantiles(df: DataFrame, values: dict[str, Column], probs: list[float],
                    extents: dict | None = None) -> dict[str, list[float | None]]:
    """Quantiles with linear interpolation at position (n - 1) * p of the sorted values."""
    extents = extents or column_extents(df, values)
    ranks: dict[str, list[int]] = {}
    for name, (n, _, _) in extents.items():
        if n:
            ranks[name] = [r for p in probs
                           for r in (math.floor((n - 1) * p), math.ceil((n - 1) * p))]
    stats = order_statistics(df, {k: values[k] for k in ranks}, ranks, extents) if ranks else {}
    out: dict[str, list[float | None]] = {}
    for name, (n, _, _) in extents.items():
        if not n:
            out[name] = [None] * len(probs)
            continue
        res = []
        for p in probs:
            pos = (n - 1) * p
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            v_lo = stats[(name, lo_r)][0]
            v_hi = stats[(name, hi_r)][0]
            res.append(v_lo + (pos - lo_r) * (v_hi - v_lo))
        out[name] = res
    return out
