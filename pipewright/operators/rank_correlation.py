"""Rank correlation matrices over pairwise-complete rows.

Both work on *cells*: for each column pair, the distinct (x, y) value pairs of
the rows where both are present, with their multiplicity ``w``.  A hot value
therefore costs one cell, not a third of the table.

Spearman: average ranks per distinct value come from distributed running
totals (``functions.prefix``), are joined back to the cells, and a weighted
Pearson coefficient of the ranks is one aggregation.

Kendall tau-b: C - D = sum over cells of w * (LL + LE - XB), where LL, LE
and XB weigh the cells with smaller x and, respectively, smaller y, smaller
or equal y, and any y.  Cells are cut into x-blocks and y-buckets at
approximate quantiles.  The cross-block part of LL/LE comes from a bounded
block histogram plus a sweep of each y-bucket; the within-block part from a
sweep of each x-block.  Both sweeps are NumPy passes over one group each and
emit one partial sum per group, so nothing but bounded tables reaches the
driver and no pair of rows is ever materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.functions.columns import finite_double
from pipewright.functions.prefix import running_totals
from pipewright.session import ship_library

CELLS_PER_GROUP = 200_000


def pair_cells(df: DataFrame, names: list[str]) -> tuple[DataFrame, list[tuple[str, str]]]:
    xs = {n: finite_double(df, n) for n in names}
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    parts = [F.struct(F.lit(k).alias("p"), xs[a].alias("x"), xs[b].alias("y")) for k, (a, b) in enumerate(pairs)]
    cells = (df.select(F.explode(F.array(*parts)).alias("s")).select("s.*")
             .where(F.col("x").isNotNull() & F.col("y").isNotNull())
             .groupBy("p", "x", "y").agg(F.count("*").alias("w")))
    return cells, pairs


def _diagonal(df: DataFrame, names: list[str]) -> dict[str, float]:
    """1.0 for columns with at least two rows and two distinct values, else 0.0."""
    r = df.agg(*[F.count_distinct(finite_double(df, n)).alias(f"d{i}") for i, n in enumerate(names)]).first()
    return {n: 1.0 if r[f"d{i}"] >= 2 else 0.0 for i, n in enumerate(names)}


def _matrix(spark, names, pairs, values: dict[int, float], diag: dict[str, float]) -> DataFrame:
    cell = {}
    for k, (a, b) in enumerate(pairs):
        v = values.get(k)
        v = 0.0 if v is None or math.isnan(v) else max(-1.0, min(1.0, v))
        cell[(a, b)] = cell[(b, a)] = v
    for n in names:
        cell[(n, n)] = diag[n]
    return spark.createDataFrame([(a, b, cell[(a, b)]) for a in names for b in names],
                                 "col_a string, col_b string, corr double")


def correlation_spearman(df: DataFrame, names: list[str]) -> DataFrame:
    """Pearson coefficient of average ranks, ranked within each pair's complete rows."""
    spark = df.sparkSession
    cells, pairs = pair_cells(df, names)
    cells = cells.checkpoint()
    sides = (cells.groupBy("p", F.col("x").alias("v")).agg(F.sum("w").alias("cnt")).withColumn("side", F.lit("x"))
             .unionByName(cells.groupBy("p", F.col("y").alias("v")).agg(F.sum("w").alias("cnt"))
                          .withColumn("side", F.lit("y"))))
    sides = sides.withColumn("g", F.concat(F.col("p").cast("string"), F.lit(":"), F.col("side")))
    ranked = running_totals(sides, "v", ["cnt"], group_col="g").withColumn(
        "rank", F.col("cum_cnt") - F.col("cnt") + (F.col("cnt") + F.lit(1)) / 2.0)
    rx = ranked.where(F.col("side") == "x").select("p", F.col("v").alias("x"), F.col("rank").alias("rx"))
    ry = ranked.where(F.col("side") == "y").select("p", F.col("v").alias("y"), F.col("rank").alias("ry"))
    w = F.col("w").cast("double")
    stats = (cells.join(rx, ["p", "x"]).join(ry, ["p", "y"]).groupBy("p")
             .agg(F.sum(w).alias("n"), F.sum(w * F.col("rx")).alias("sx"), F.sum(w * F.col("ry")).alias("sy"),
                  F.sum(w * F.col("rx") * F.col("rx")).alias("sxx"), F.sum(w * F.col("ry") * F.col("ry")).alias("syy"),
                  F.sum(w * F.col("rx") * F.col("ry")).alias("sxy")).collect())
    values = {}
    for r in stats:
        n = r["n"]
        if n < 2:
            continue
        vx = r["sxx"] - r["sx"] ** 2 / n
        vy = r["syy"] - r["sy"] ** 2 / n
        if vx <= 1e-12 * max(1.0, r["sxx"]) or vy <= 1e-12 * max(1.0, r["syy"]):
            values[r["p"]] = 0.0
            continue
        values[r["p"]] = (r["sxy"] - r["sx"] * r["sy"] / n) / math.sqrt(vx * vy)
    return _matrix(spark, names, pairs, values, _diagonal(df, names))


def _bucket_bounds(cells: DataFrame, col: str, parts: int) -> dict[int, list[float]]:
    if parts <= 1:
        return {}
    probs = [i / parts for i in range(1, parts)]
    rows = cells.groupBy("p").agg(F.percentile_approx(col, probs, 10_000).alias("b")).collect()
    return {r["p"]: sorted(set(r["b"] or [])) for r in rows}


def _bucket(bounds: dict[int, list[float]], col: str):
    if not bounds:
        return F.lit(0)
    parts = []
    for p, b in bounds.items():
        parts += [F.lit(p), F.array(*[F.lit(float(v)) for v in b]).cast("array<double>")]
    arr = F.coalesce(F.try_element_at(F.create_map(*parts), F.col("p")), F.array().cast("array<double>"))
    return F.size(F.filter(arr, lambda v: v < F.col(col)))


def _fenwick_sweep(keys: np.ndarray, pos: np.ndarray, w: np.ndarray, size: int):
    """Visit items in ascending ``keys`` (equal keys together) with a Fenwick tree over ``pos``.

    Returns, per item, the weight of items with a strictly smaller key and
    position < own (``lt``) or <= own (``le``), and of items with a smaller or
    equal key and position < own (``eq_lt``).
    """
    order = np.argsort(keys, kind="stable")
    tree = np.zeros(size + 2)

    def add(i, v):
        i += 1
        while i < len(tree):
            tree[i] += v
            i += i & -i

    def below(i):  # total weight at positions < i
        s = 0.0
        while i > 0:
            s += tree[i]
            i -= i & -i
        return s

    lt = np.zeros(len(keys))
    le = np.zeros(len(keys))
    eq_lt = np.zeros(len(keys))
    ks = keys[order]
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and ks[j] == ks[i]:
            j += 1
        idx = order[i:j]
        for t in idx:
            lt[t] = below(pos[t])
            le[t] = below(pos[t] + 1)
        for t in idx:
            add(pos[t], w[t])
        for t in idx:
            eq_lt[t] = below(pos[t])
        i = j
    return lt, le, eq_lt


def correlation_kendall(df: DataFrame, names: list[str]) -> DataFrame:
    """Kendall tau-b matrix; undefined cells (zero denominator) are 0.0."""
    spark = df.sparkSession
    ship_library(spark)
    cells, pairs = pair_cells(df, names)
    cells = cells.checkpoint()
    per_pair = {r["p"]: r for r in cells.groupBy("p").agg(F.sum("w").alias("n"), F.count("*").alias("m")).collect()}
    biggest = max((r["m"] for r in per_pair.values()), default=0)
    parts = max(1, min(1000, math.ceil(biggest / CELLS_PER_GROUP)))
    bx = _bucket_bounds(cells, "x", parts)
    by = _bucket_bounds(cells, "y", parts)
    blocked = cells.withColumns({"bx": _bucket(bx, "x"), "by": _bucket(by, "y")}).checkpoint()
    # Block histogram (bounded: pairs x buckets x blocks) and per-block totals.
    hist = blocked.groupBy("p", "by", "bx").agg(F.sum("w").alias("w")).collect()
    H: dict[int, np.ndarray] = {}
    for r in hist:
        H.setdefault(r["p"], np.zeros((parts, parts)))[r["by"], r["bx"]] += r["w"]
    # offset[p][by][bx] = weight in y-buckets < by and x-blocks < bx
    offsets = {}
    for p, h in H.items():
        cy = np.vstack([np.zeros((1, parts)), np.cumsum(h, axis=0)[:-1]])
        offsets[p] = np.hstack([np.zeros((parts, 1)), np.cumsum(cy, axis=1)[:, :-1]])
    block_w = {p: h.sum(axis=0) for p, h in H.items()}

    def cross(key, pdf: pd.DataFrame) -> pd.DataFrame:
        p, b = int(key[0]), int(key[1])
        base = offsets[p][b][pdf["bx"].to_numpy()]
        w = pdf["w"].to_numpy(float)
        # smaller x-block, and y strictly smaller (ll) or smaller-or-equal (le)
        ll, _, le = _fenwick_sweep(pdf["y"].to_numpy(), pdf["bx"].to_numpy(), w, parts)
        return pd.DataFrame({"p": [p], "s": [float(np.sum(w * (ll + le + 2 * base)))]})

    def within(key, pdf: pd.DataFrame) -> pd.DataFrame:
        p, b = int(key[0]), int(key[1])
        ys = np.unique(pdf["y"].to_numpy())
        yr = np.searchsorted(ys, pdf["y"].to_numpy())
        w = pdf["w"].to_numpy(float)
        # strictly smaller x, and y strictly smaller (ll) or smaller-or-equal (le)
        ll, le, _ = _fenwick_sweep(pdf["x"].to_numpy(), yr, w, len(ys))
        x = pdf["x"].to_numpy()
        order = np.argsort(x, kind="stable")
        xs = x[order]
        cw = np.cumsum(w[order])
        first = np.searchsorted(xs, xs, side="left")
        before = np.where(first > 0, cw[first - 1], 0.0)
        xb = np.empty(len(x))
        xb[order] = before
        xb += float(block_w[p][:b].sum())
        return pd.DataFrame({"p": [p], "s": [float(np.sum(w * (ll + le - xb)))]})

    schema = "p int, s double"
    s1 = blocked.groupBy("p", "by").applyInPandas(cross, schema).groupBy("p").agg(F.sum("s").alias("s")).collect()
    s2 = blocked.groupBy("p", "bx").applyInPandas(within, schema).groupBy("p").agg(F.sum("s").alias("s")).collect()
    s = {r["p"]: r["s"] for r in s1}
    for r in s2:
        s[r["p"]] = s.get(r["p"], 0.0) + r["s"]
    ties_x = {r["p"]: r["t"] for r in cells.groupBy("p", "x").agg(F.sum("w").alias("c"))
              .groupBy("p").agg(F.sum(F.col("c").cast("double") * (F.col("c") - 1) / 2).alias("t")).collect()}
    ties_y = {r["p"]: r["t"] for r in cells.groupBy("p", "y").agg(F.sum("w").alias("c"))
              .groupBy("p").agg(F.sum(F.col("c").cast("double") * (F.col("c") - 1) / 2).alias("t")).collect()}
    values = {}
    for p, r in per_pair.items():
        n = r["n"]
        total = n * (n - 1) / 2
        den = (total - ties_x.get(p, 0.0)) * (total - ties_y.get(p, 0.0))
        values[p] = s.get(p, 0.0) / math.sqrt(den) if den > 0 else 0.0
    return _matrix(spark, names, pairs, values, _diagonal(df, names))
