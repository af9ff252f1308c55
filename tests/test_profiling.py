import pytest


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from pipewright.functions.selection import exact_quantiles, order_statistics
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 2.5), rng.integers(0, 5, 200)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(7)
    got = exact_quantiles(df, {"x": F.col("x")}, [0.0, 0.1, 0.25, 0.5, 0.9, 1.0])["x"]
    want = np.quantile(vals, [0.0, 0.1, 0.25, 0.5, 0.9, 1.0])
    assert np.allclose(got, want)
    stats = order_statistics(df, {"x": F.col("x")}, {"x": [0, 1234, 3699]})
    s = np.sort(vals)
    for r in (0, 1234, 3699):
        v, below = stats[("x", r)]
        assert v == s[r] and below == int((s < v).sum())


def _tau_b(x, y):
    import numpy as np
    ok = ~(np.isnan(x) | np.isnan(y))
    x, y = x[ok], y[ok]
    dx = np.sign(x[:, None] - x[None, :])
    dy = np.sign(y[:, None] - y[None, :])
    s = (dx * dy).sum() / 2
    n = len(x)
    p = n * (n - 1) / 2
    tx = ((dx == 0).sum() - n) / 2
    ty = ((dy == 0).sum() - n) / 2
    den = (p - tx) * (p - ty)
    return s / den ** 0.5 if den > 0 else 0.0


def test_kendall_blocks_agree_with_single_block(spark):
    import numpy as np
    from pipewright.operators import rank_correlation as rc
    rng = np.random.default_rng(5)
    x = rng.integers(0, 40, 3000).astype(float)
    y = (x + rng.integers(0, 25, 3000)).astype(float)
    y[::17] = np.nan
    df = spark.createDataFrame([(float(a), None if np.isnan(b) else float(b)) for a, b in zip(x, y)], "x double, y double")
    old = rc.CELLS_PER_GROUP
    try:
        rc.CELLS_PER_GROUP = 50
        blocked = {(r.col_a, r.col_b): r.corr for r in rc.correlation_kendall(df, ["x", "y"]).collect()}
    finally:
        rc.CELLS_PER_GROUP = old
    assert abs(blocked[("x", "y")] - _tau_b(x, y)) < 1e-9
