"""Evaluation metrics over (label, prediction) columns of any DataFrame.

Classification metrics come from the confusion counts, one ``groupBy`` whose
result has at most classes x classes rows.  Regression metrics are one
aggregation.  The ROC curve aggregates by distinct score and uses
distributed running totals, so no step gathers the rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.functions.columns import col
from pipewright.functions.prefix import running_totals


def confusion_counts(df: DataFrame, label: str, prediction: str) -> tuple[list, dict]:
    """Sorted label union and {(actual, predicted): count}."""
    rows = df.groupBy(col(label).alias("a"), col(prediction).alias("p")).count().collect()
    counts = {(r["a"], r["p"]): r["count"] for r in rows}
    labels = sorted({a for a, _ in counts} | {p for _, p in counts})
    return labels, counts


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row per (actual, predicted) label pair, zeros included, with the row share."""
    counts = df.groupBy(col(label).alias("actual"), col(prediction).alias("predicted")).count()
    labels = sorted({r[0] for r in counts.select("actual").union(counts.select("predicted"))
                     .distinct().collect()})
    spark = df.sparkSession
    dt = df.schema[label].dataType.simpleString()
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels],
                                 f"actual {dt}, predicted {dt}")
    per_actual = counts.groupBy("actual").agg(F.sum("count").alias("support"))
    return (grid.join(F.broadcast(counts), ["actual", "predicted"], "left")
            .join(F.broadcast(per_actual), "actual", "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce(F.try_divide(F.coalesce("count", F.lit(0)).cast("double"), F.col("support")),
                               F.lit(0.0)).alias("row_share")))


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def per_class(labels: list, counts: dict) -> dict:
    """precision, recall, f1, support per label (0/0 taken as 0)."""
    out = {}
    for c in labels:
        tp = counts.get((c, c), 0)
        pred = sum(v for (a, p), v in counts.items() if p == c)
        act = sum(v for (a, p), v in counts.items() if a == c)
        prec, rec = _div(tp, pred), _div(tp, act)
        out[c] = {"precision": prec, "recall": rec, "f1": _div(2 * prec * rec, prec + rec),
                  "support": act, "tp": tp, "pred": pred}
    return out


def classification_summary(df: DataFrame, label: str, prediction: str) -> dict:
    labels, counts = confusion_counts(df, label, prediction)
    pc = per_class(labels, counts)
    n = sum(counts.values())
    acc = _div(sum(counts.get((c, c), 0) for c in labels), n)
    w = {k: _div(sum(pc[c][k] * pc[c]["support"] for c in labels), n)
         for k in ("precision", "recall", "f1")}
    return {"labels": labels, "counts": counts, "per_class": pc, "n": n, "accuracy": acc, "weighted": w}


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1."""
    s = classification_summary(df, label, prediction)
    w = s["weighted"]
    return df.sparkSession.createDataFrame(
        [(s["accuracy"], w["precision"], w["recall"], w["f1"])],
        "accuracy double, precision double, recall double, f1 double")


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class rows plus accuracy, macro avg and weighted avg rows."""
    s = classification_summary(df, label, prediction)
    pc, labels, n = s["per_class"], s["labels"], s["n"]
    rows = [(str(c), pc[c]["precision"], pc[c]["recall"], pc[c]["f1"], pc[c]["support"]) for c in labels]
    rows.append(("accuracy", None, None, s["accuracy"], n))
    k = len(labels)
    rows.append(("macro avg", _div(sum(pc[c]["precision"] for c in labels), k),
                 _div(sum(pc[c]["recall"] for c in labels), k),
                 _div(sum(pc[c]["f1"] for c in labels), k), n))
    w = s["weighted"]
    rows.append(("weighted avg", w["precision"], w["recall"], w["f1"], n))
    return df.sparkSession.createDataFrame(
        rows, "label string, precision double, recall double, f1 double, support bigint")


def score_metric(df: DataFrame, label: str, prediction: str, metric: str, average: str,
                 positive=1) -> float:
    """One of accuracy, precision, recall, f1 under binary, micro, macro or weighted averaging."""
    s = classification_summary(df, label, prediction)
    pc, labels, n = s["per_class"], s["labels"], s["n"]
    if metric == "accuracy":
        return s["accuracy"]
    if metric not in ("precision", "recall", "f1"):
        raise ValueError(f"unknown metric {metric}")
    if average == "binary":
        c = pc.get(positive)
        return c[metric] if c else 0.0
    if average == "micro":
        tp = sum(pc[c]["tp"] for c in labels)
        pred = sum(pc[c]["pred"] for c in labels)
        act = sum(pc[c]["support"] for c in labels)
        p, r = _div(tp, pred), _div(tp, act)
        return {"precision": p, "recall": r, "f1": _div(2 * p * r, p + r)}[metric]
    if average == "macro":
        return _div(sum(pc[c][metric] for c in labels), len(labels))
    if average == "weighted":
        return s["weighted"][metric]
    raise ValueError(f"unknown average {average}")


def regression_summary(df: DataFrame, actual: str, predicted: str) -> dict:
    """MSE, RMSE, MAE, R2, explained variance and MAPE in one aggregation."""
    y = col(actual).cast("double")
    p = col(predicted).cast("double")
    r = y - p
    row = df.agg(F.count("*").alias("n"), F.avg(r * r).alias("mse"), F.avg(F.abs(r)).alias("mae"),
                 F.var_pop(y).alias("vy"), F.var_pop(r).alias("vr"),
                 F.sum(r * r).alias("ssr"), F.count_if(r != 0).alias("nz"),
                 F.avg(F.when(y != 0, F.abs(r / y))).alias("mape")).collect()[0]
    n = row["n"]
    if not n:
        raise ValueError("no rows to evaluate")
    sst = row["vy"] * n
    if sst == 0:
        r2 = 1.0 if row["nz"] == 0 else 0.0
    else:
        r2 = 1.0 - row["ssr"] / sst
    if row["vy"] == 0:
        ev = 1.0 if row["vr"] == 0 else 0.0
    else:
        ev = 1.0 - row["vr"] / row["vy"]
    mse = row["mse"]
    return {"mse": mse, "rmse": mse ** 0.5, "mae": row["mae"], "r2": r2,
            "explained_variance": ev, "mape": 100.0 * row["mape"] if row["mape"] is not None else 0.0}


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    s = regression_summary(df, actual, predicted)
    return df.sparkSession.createDataFrame(
        [(s["mse"], s["rmse"], s["mae"], s["r2"], s["explained_variance"], s["mape"])],
        "mse double, rmse double, mae double, r2 double, explained_variance double, mape double")


def residuals(df: DataFrame, actual: str, predicted: str, keys: list[str]) -> DataFrame:
    """Actual, predicted and actual - predicted per row."""
    return df.select(*keys, col(actual).alias("actual"), col(predicted).cast("double").alias("predicted"),
                     (col(actual).cast("double") - col(predicted).cast("double")).alias("residual"))


def roc_curve(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """ROC points by descending distinct score, redundant points dropped, after a
    (0, 0) start point; the trapezoid AUC is on every row.

    Counts per distinct score, distributed running totals in descending order,
    and the next score's counts through an equi-join on the rank: a point is
    kept when the counts change between it and the next (plus the first and
    last).  The AUC sums each score group's trapezoid, so it needs no neighbours.
    """
    s = col(score).cast("double")
    g = (df.where(s.isNotNull() & col(label).isNotNull())
         .groupBy(s.alias("threshold"))
         .agg(F.count_if(col(label) == F.lit(positive)).alias("pos"),
              F.count_if(col(label) != F.lit(positive)).alias("neg"))
         .withColumns({"_neg_thr": -F.col("threshold"), "one": F.lit(1)}))
    tot = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count("*").alias("m")).collect()[0]
    P, N, m = tot["P"] or 0, tot["N"] or 0, tot["m"]
    if not P or not N:
        raise ValueError("the ROC curve needs both classes")
    cum = running_totals(g, "_neg_thr", ["pos", "neg", "one"])
    auc = cum.agg(F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0))).collect()[0][0] / (P * N)
    nxt = cum.select((F.col("cum_one") - 1).alias("rank"), F.col("pos").alias("npos"),
                     F.col("neg").alias("nneg"))
    kept = (cum.withColumnRenamed("cum_one", "rank").join(nxt, "rank", "left")
            .where((F.col("rank") == 1) | (F.col("rank") == m) |
                   (F.col("npos") != F.col("pos")) | (F.col("nneg") != F.col("neg")))
            .select("rank", "threshold", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                    F.lit(1).alias("k")))
    numbered = running_totals(kept, "rank", ["k"])
    spark = df.sparkSession
    start = spark.createDataFrame([(0, None, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    pts = numbered.select(F.col("cum_k").cast("int").alias("point"), "threshold",
                          (F.col("fp") / F.lit(float(N))).alias("fpr"),
                          (F.col("tp") / F.lit(float(P))).alias("tpr"))
    return start.unionByName(pts).withColumn("auc", F.lit(float(auc)))
