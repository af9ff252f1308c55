"""Evaluation jobs over listings.

The classification jobs score a fixed rule (sold when air conditioning is
exactly 'yes') and the regression jobs a fixed price rule (1000 x area), so
the metrics can be checked independently of any model; the same operators
evaluate real model predictions elsewhere.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.jobs.common import ROW_KEYS
from pipewright.operators import metrics
from pipewright.sources.sinks import write_table
from pipewright.sources.tables import listings


def sold_rule(df: DataFrame) -> DataFrame:
    """Rows with a sold label; ``actual`` and the rule's ``prediction`` (both INT)."""
    return (df.where(F.col("sold_90d").isNotNull())
            .withColumns({"actual": F.col("sold_90d"),
                          "prediction": F.when(F.col("airconditioning") == "yes", 1).otherwise(0)}))


def price_rule(df: DataFrame, factor: float = 1000.0) -> DataFrame:
    """Rows with price and area; ``actual`` price and ``prediction`` = factor x area."""
    return (df.where(F.col("price").isNotNull() & F.col("area").isNotNull())
            .withColumns({"actual": F.col("price"),
                          "prediction": F.lit(factor) * F.col("area").cast("double")}))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted sold labels, zeros included, with row shares."""
    return metrics.confusion_matrix(sold_rule(listings(spark, data_dir)), "actual", "prediction")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of the sold rule."""
    return metrics.classification_metrics(sold_rule(listings(spark, data_dir)), "actual", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of the sold rule."""
    return metrics.classification_report(sold_rule(listings(spark, data_dir)), "actual", "prediction")


def score_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the sold rule under each averaging mode, plus accuracy."""
    df = sold_rule(listings(spark, data_dir)).select("actual", "prediction").cache()
    try:
        rows = [(m, a, metrics.score_metric(df, "actual", "prediction", m, a))
                for m in ("precision", "recall", "f1")
                for a in ("binary", "micro", "macro", "weighted")]
        rows.append(("accuracy", "none", metrics.score_metric(df, "actual", "prediction", "accuracy", "none")))
    finally:
        df.unpersist()
    return spark.createDataFrame(rows, "metric string, average string, value double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R2, explained variance and MAPE of the price rule."""
    return metrics.regression_metrics(price_rule(listings(spark, data_dir)), "actual", "prediction")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and residual price of every scored listing."""
    return metrics.residuals(price_rule(listings(spark, data_dir)), "actual", "prediction", ROW_KEYS)


def _r4(x: float) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def evaluate_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluate step on two inputs: the task is regression when any prediction is
    fractional, else classification; metrics are rounded to four decimals.  The
    confusion matrix of classification inputs is written out."""
    df = listings(spark, data_dir)
    return evaluate_inputs(spark, {"sold_rule": sold_rule(df), "price_rule": price_rule(df, 987.5)}, "evaluate_auto")


def evaluate_inputs(spark: SparkSession, inputs: dict[str, DataFrame], job: str) -> DataFrame:
    """Metrics of each input's ``actual`` and ``prediction`` columns, by the task that the predictions show.

    An input without rows gives none.
    """
    rows = []
    for name, d in inputs.items():
        fractional = d.agg(F.bool_or(F.col("prediction").cast("double")
                                     != F.floor(F.col("prediction").cast("double")))).collect()[0][0]
        if fractional is None:
            continue
        if fractional:
            s = metrics.regression_summary(d, "actual", "prediction")
            rows += [(name, "regression", k, _r4(s[k])) for k in ("mse", "rmse", "mae", "r2")]
        else:
            s = metrics.classification_summary(d, "actual", "prediction")
            rows.append((name, "classification", "accuracy", _r4(s["accuracy"])))
            rows += [(name, "classification", k, _r4(s["weighted"][k])) for k in ("precision", "recall", "f1")]
            write_table(metrics.confusion_matrix(d, "actual", "prediction"), job, f"confusion_{name}")
    return spark.createDataFrame(rows, "input_name string, task string, metric string, value double")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of floor area as a score for selling within 90 days, and its AUC."""
    df = listings(spark, data_dir).where(F.col("sold_90d").isNotNull() & F.col("area").isNotNull())
    return metrics.roc_curve(df, "sold_90d", "area")


_SOLD = """d AS (SELECT sold_90d AS a, CASE WHEN airconditioning = 'yes' THEN 1 ELSE 0 END AS p
                 FROM listings WHERE sold_90d IS NOT NULL)"""

_PER_CLASS = _SOLD + """,
labels AS (SELECT a AS v FROM d UNION SELECT p FROM d),
pc AS (SELECT v,
         count_if(a = v AND p = v) AS tp, count_if(p = v) AS npred, count_if(a = v) AS support
       FROM labels, d GROUP BY v),
m AS (SELECT v, support,
        CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, tp, npred FROM pc),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT count(*) AS n, count_if(a = p) AS hits FROM d)"""

CONFUSION_COUNTS_SQL = "WITH " + _SOLD + """,
labels AS (SELECT a AS v FROM d UNION SELECT p FROM d),
c AS (SELECT a, p, count(*) AS n FROM d GROUP BY 1, 2),
s AS (SELECT a, count(*) AS n FROM d GROUP BY 1)
SELECT x.v AS actual, y.v AS predicted, coalesce(c.n, 0) AS count,
       CASE WHEN s.n IS NULL THEN 0.0 ELSE coalesce(c.n, 0) / s.n END AS row_share
FROM labels x CROSS JOIN labels y
LEFT JOIN c ON c.a = x.v AND c.p = y.v
LEFT JOIN s ON s.a = x.v
"""

WEIGHTED_METRICS_SQL = "WITH " + _PER_CLASS + """
SELECT hits / n AS accuracy, sum(precision * support) / n AS precision,
       sum(recall * support) / n AS recall, sum(f1 * support) / n AS f1
FROM f, tot GROUP BY hits, n
"""

CLASS_REPORT_SQL = "WITH " + _PER_CLASS + """
SELECT CAST(v AS VARCHAR) AS label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, hits / n, n FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM f, tot
UNION ALL SELECT 'weighted avg', sum(precision * support) / max(n), sum(recall * support) / max(n),
                 sum(f1 * support) / max(n), max(n) FROM f, tot
"""

AVERAGED_METRICS_SQL = "WITH " + _PER_CLASS + """,
micro AS (SELECT sum(tp) / sum(npred) AS p, sum(tp) / sum(support) AS r FROM f),
mf AS (SELECT p, r, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM micro),
b AS (SELECT coalesce((SELECT precision FROM f WHERE v = 1), 0.0) AS precision,
             coalesce((SELECT recall FROM f WHERE v = 1), 0.0) AS recall,
             coalesce((SELECT f1 FROM f WHERE v = 1), 0.0) AS f1)
SELECT 'precision' AS metric, 'binary' AS average, precision AS value FROM b
UNION ALL SELECT 'recall', 'binary', recall FROM b
UNION ALL SELECT 'f1', 'binary', f1 FROM b
UNION ALL SELECT 'precision', 'micro', p FROM mf
UNION ALL SELECT 'recall', 'micro', r FROM mf
UNION ALL SELECT 'f1', 'micro', f1 FROM mf
UNION ALL SELECT 'precision', 'macro', avg(precision) FROM f
UNION ALL SELECT 'recall', 'macro', avg(recall) FROM f
UNION ALL SELECT 'f1', 'macro', avg(f1) FROM f
UNION ALL SELECT 'precision', 'weighted', sum(precision * support) / max(n) FROM f, tot
UNION ALL SELECT 'recall', 'weighted', sum(recall * support) / max(n) FROM f, tot
UNION ALL SELECT 'f1', 'weighted', sum(f1 * support) / max(n) FROM f, tot
UNION ALL SELECT 'accuracy', 'none', hits / n FROM tot
"""

_PRICE = """d AS (SELECT listing_id, listed_at, ingested_at, price AS a,
                       1000.0 * CAST(area AS DOUBLE) AS p FROM listings
                 WHERE price IS NOT NULL AND area IS NOT NULL)"""

PRICE_RULE_METRICS_SQL = "WITH " + _PRICE + """,
s AS (SELECT avg((a - p) * (a - p)) AS mse, avg(abs(a - p)) AS mae, var_pop(a) AS vy,
             var_pop(a - p) AS vr, sum((a - p) * (a - p)) AS ssr, count(*) AS n,
             count_if(a - p <> 0) AS nz, avg(CASE WHEN a <> 0 THEN abs((a - p) / a) END) AS mape FROM d)
SELECT mse, sqrt(mse) AS rmse, mae,
       CASE WHEN vy * n = 0 THEN (CASE WHEN nz = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - ssr / (vy * n) END AS r2,
       CASE WHEN vy = 0 THEN (CASE WHEN vr = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - vr / vy END
         AS explained_variance,
       coalesce(100 * mape, 0.0) AS mape
FROM s
"""

PRICE_RESIDUALS_SQL = "WITH " + _PRICE + """
SELECT listing_id, listed_at, ingested_at, a AS actual, p AS predicted,
       CAST(a AS DOUBLE) - p AS residual FROM d
"""

EVALUATE_SQL = "WITH " + _PER_CLASS + """,
pr AS (SELECT price AS a, 987.5 * CAST(area AS DOUBLE) AS p FROM listings
       WHERE price IS NOT NULL AND area IS NOT NULL),
ps AS (SELECT avg((a - p) * (a - p)) AS mse, avg(abs(a - p)) AS mae, var_pop(a) AS vy,
              sum((a - p) * (a - p)) AS ssr, count(*) AS n, count_if(a - p <> 0) AS nz,
              bool_or(p <> floor(p)) AS frac FROM pr),
w AS (SELECT hits / n AS accuracy, sum(precision * support) / n AS precision,
             sum(recall * support) / n AS recall, sum(f1 * support) / n AS f1
      FROM f, tot GROUP BY hits, n)
SELECT 'sold_rule' AS input_name, 'classification' AS task, 'accuracy' AS metric,
       round(accuracy, 4) AS value FROM w
UNION ALL SELECT 'sold_rule', 'classification', 'precision', round(precision, 4) FROM w
UNION ALL SELECT 'sold_rule', 'classification', 'recall', round(recall, 4) FROM w
UNION ALL SELECT 'sold_rule', 'classification', 'f1', round(f1, 4) FROM w
UNION ALL SELECT 'price_rule', 'regression', 'mse', round(mse, 4) FROM ps
UNION ALL SELECT 'price_rule', 'regression', 'rmse', round(sqrt(mse), 4) FROM ps
UNION ALL SELECT 'price_rule', 'regression', 'mae', round(mae, 4) FROM ps
UNION ALL SELECT 'price_rule', 'regression', 'r2',
  round(CASE WHEN vy * n = 0 THEN (CASE WHEN nz = 0 THEN 1.0 ELSE 0.0 END)
             ELSE 1 - ssr / (vy * n) END, 4) FROM ps
"""

ROC_POINTS_SQL = """
WITH g AS (SELECT CAST(area AS DOUBLE) AS t, count_if(sold_90d = 1) AS pos, count_if(sold_90d <> 1) AS neg
           FROM listings WHERE sold_90d IS NOT NULL AND area IS NOT NULL GROUP BY 1),
c AS (SELECT t, pos, neg,
             sum(pos) OVER (ORDER BY t DESC) AS tp, sum(neg) OVER (ORDER BY t DESC) AS fp,
             row_number() OVER (ORDER BY t DESC) AS r,
             lead(pos) OVER (ORDER BY t DESC) AS npos, lead(neg) OVER (ORDER BY t DESC) AS nneg,
             count(*) OVER () AS m FROM g),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
auc AS (SELECT sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) AS auc FROM c, tot),
k AS (SELECT t, tp, fp, row_number() OVER (ORDER BY t DESC) AS point FROM c
      WHERE r = 1 OR r = m OR npos <> pos OR nneg <> neg)
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr, auc FROM auc
UNION ALL
SELECT CAST(point AS INTEGER), t, fp / N, tp / P, auc FROM k, tot, auc
"""
