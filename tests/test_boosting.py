import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pipewright.jobs import models


def frame(spark, x, y):
    rows = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "x array<double>, label double")
    return rows.select(array_to_vector("x").alias("features"), "label")


@pytest.fixture(scope="module")
def noisy():
    draw = np.random.default_rng(3)
    x = np.stack([draw.normal(size=400), draw.integers(0, 3, 400), draw.normal(size=400)], axis=1)
    return x, x[:, 0] * 2 + (x[:, 1] == 2) * 3 + draw.normal(size=400) * 0.3


def test_price_job_scores_every_test_row(spark, data_root):
    smallest = f"{data_root}/sf0.001"
    got = models.boosted_trees_wide_regressor(spark, smallest).collect()
    held = spark.read.parquet(f"{smallest}/listings.parquet").where("price IS NOT NULL AND listed_at >= TIMESTAMP_NTZ '2026-01-01 00:00:00'")
    assert len(got) == held.count() and all(r["prediction"] is not None for r in got)
    assert sum(r["actual"] for r in got) == held.agg(F.sum("price")).first()[0]
