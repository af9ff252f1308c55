import pytest

from pipewright.jobs import evaluation as ev
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (ev.confusion_matrix, ev.CONFUSION_COUNTS_SQL),
    (ev.classification_metrics, ev.WEIGHTED_METRICS_SQL),
    (ev.classification_report, ev.CLASS_REPORT_SQL),
    (ev.score_metric, ev.AVERAGED_METRICS_SQL),
    (ev.regression_metrics, ev.PRICE_RULE_METRICS_SQL),
    (ev.residuals, ev.PRICE_RESIDUALS_SQL),
    (ev.evaluate_auto, ev.EVALUATE_SQL),
    (ev.roc_curve, ev.ROC_POINTS_SQL),
])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_worked_examples(spark):
    from pipewright.operators import metrics
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 0)], "a int, p int")
    r = metrics.classification_metrics(df, "a", "p").collect()[0]
    assert (r.accuracy, r.precision, r.recall) == (0.5, 0.25, 0.5)
    assert abs(r.f1 - 1 / 3) < 1e-12
    reg = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0), (4.0, 5.0)], "a double, p double")
    s = metrics.regression_summary(reg, "a", "p")
    assert s["mse"] == 1.0 and s["mae"] == 1.0 and abs(s["r2"] - 0.625) < 1e-12
    assert abs(s["explained_variance"] - 2 / 3) < 1e-12 and abs(s["mape"] - 37.5) < 1e-12


def test_roc_needs_both_classes(spark):
    from pipewright.operators import metrics
    df = spark.createDataFrame([(1, 2.0), (1, 3.0)], "y int, s double")
    with pytest.raises(ValueError):
        metrics.roc_curve(df, "y", "s")


def test_running_totals_across_buckets(spark):
    import numpy as np
    from pipewright.functions.prefix import running_totals
    vals = np.random.default_rng(3).permutation(5000)
    df = spark.createDataFrame([(int(v), 1) for v in vals], "x bigint, one int").repartition(5)
    got = running_totals(df, "x", ["one"], rows_per_bucket=300).collect()
    assert all(r["cum_one"] == r["x"] + 1 for r in got)
