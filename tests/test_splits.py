import math

import pytest

from pipewright.jobs import splits


def _counts(df, *cols):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*cols).count().collect()}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_holdout_sizes_and_repeatability(spark, data_root, data):
    d = f"{data_root}/{data}"
    a = splits.split_holdout(spark, d)
    n = spark.read.parquet(f"{d}/listings.parquet").where("price IS NOT NULL").count()
    c = _counts(a, "_split")
    assert c[("test",)] == math.ceil(0.2 * n) and c[("test",)] + c[("train",)] == n
    b = splits.split_holdout(spark, d)
    assert sorted(a.collect()) == sorted(b.collect())


def test_folds_balanced(spark, odd_dir):
    out = splits.assign_folds(spark, odd_dir)
    counts = _counts(out, "sold_90d", "fold")
    classes = {c for c, _ in counts}
    for c in classes:
        sizes = [counts.get((c, f), 0) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    overall = [sum(counts.get((c, f), 0) for c in classes) for f in range(5)]
    assert max(overall) - min(overall) <= 2
