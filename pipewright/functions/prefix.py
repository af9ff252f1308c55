"""Distributed running totals (prefix sums) in a global order.

A window ordered over the whole table runs in one task.  Instead the order
column is cut into buckets at approximate quantiles, each bucket's totals
are summed (a bounded table: buckets x groups), the driver turns them into
per-bucket offsets, and a window partitioned by bucket adds the offset.  The
bucket of a row is a pure function of its value and the fitted bounds, so a
re-run after an executor loss recomputes the same buckets.

Rows are expected to have distinct order values within a group; aggregate
repeated values first (which also defuses hot keys).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 2_000


def _bucket_expr(bounds: Column, x: Column) -> Column:
    return F.size(F.filter(bounds, lambda b: b < x))


def running_totals(df: DataFrame, order_col: str, sums: list[str],
                   group_col: str | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows with order value <= this row's, per group."""
    n_rows = df.count()
    n_buckets = max(1, min(MAX_BUCKETS, math.ceil(n_rows / rows_per_bucket)))
    x = F.col(order_col).cast("double")
    gkey = F.col(group_col).cast("string") if group_col else F.lit("")
    if n_buckets == 1:
        bucket = F.lit(0)
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds_rows = (df.groupBy(gkey.alias("_g"))
                       .agg(F.percentile_approx(x, probs, 10_000).alias("_b")).collect())
        bounds = {r["_g"]: sorted(set(r["_b"] or [])) for r in bounds_rows}
        parts = []
        for g, b in bounds.items():
            parts += [F.lit(g), F.array(*[F.lit(float(v)) for v in b]).cast("array<double>")]
        bmap = F.create_map(*parts)
        bucket = _bucket_expr(F.coalesce(F.try_element_at(bmap, gkey), F.array().cast("array<double>")), x)
    tagged = df.withColumns({"_g": gkey, "_bucket": bucket})
    totals = tagged.groupBy("_g", "_bucket").agg(*[F.sum(c).alias(c) for c in sums]).collect()
    per_group: dict[str, list] = {}
    for r in totals:
        per_group.setdefault(r["_g"], []).append(r)
    offsets: dict[str, dict[str, float]] = {c: {} for c in sums}
    for g, rows in per_group.items():
        rows.sort(key=lambda r: r["_bucket"])
        run = {c: 0 for c in sums}
        for r in rows:
            key = f"{g}\u0000{r['_bucket']}"
            for c in sums:
                offsets[c][key] = run[c]
                run[c] += r[c] or 0
    w = (Window.partitionBy("_g", "_bucket").orderBy(F.col(order_col))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    key = F.concat(F.col("_g"), F.lit("\u0000"), F.col("_bucket").cast("string"))
    out = {}
    for c in sums:
        m = offsets[c]
        if len(m) == 1:
            off = F.lit(next(iter(m.values())))
        else:
            parts = []
            for k, v in m.items():
                parts += [F.lit(k), F.lit(v)]
            off = F.try_element_at(F.create_map(*parts), key)
        out[f"cum_{c}"] = F.sum(c).over(w) + off
    return tagged.withColumns(out).drop("_g", "_bucket")
