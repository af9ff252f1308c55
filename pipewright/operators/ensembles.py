"""AdaBoost (SAMME) over decision stumps.

Each round is one aggregation: the weighted class totals per (feature,
quantile bin), a table of at most features x bins x classes rows, from which
the driver picks the depth-1 split with the lowest weighted Gini impurity and
reads its weighted error directly.  The row weights are recomputed every
round as one expression over the stumps found so far (w = exp(sum of alpha
over the stumps that miss the row)), so the plan never grows a chain of
dependent projections.  The fitted model is the list of stumps (feature,
threshold, left and right class) and their weights; scoring is one
projection.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.operators.base import FittedModel
from pipewright.operators.bayes import argmax_class


def stump_expr(arr: Column, s: dict) -> Column:
    if math.isinf(s["threshold"]):
        return F.lit(s["left"])
    return F.when(arr[s["feature"]] <= F.lit(s["threshold"]), F.lit(s["left"])).otherwise(F.lit(s["right"]))


class AdaBoostModel(FittedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        arr = vector_to_array(F.col(st["features"]))
        classes = st["classes"]
        scores = []
        for k in classes:
            s = F.lit(0.0)
            for stump, a in zip(st["stumps"], st["alphas"]):
                s = s + F.when(stump_expr(arr, stump) == F.lit(float(k)), F.lit(a)).otherwise(F.lit(0.0))
            scores.append(s)
        return dataset.withColumn("prediction", argmax_class(scores, classes))


class AdaBoostClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    n_estimators = Param(Params._dummy(), "n_estimators", "boosting rounds", TypeConverters.toInt)
    learning_rate = Param(Params._dummy(), "learning_rate", "shrinkage", TypeConverters.toFloat)
    featuresCol = Param(Params._dummy(), "featuresCol", "vector column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    seed = Param(Params._dummy(), "seed", "seed", TypeConverters.toInt)

    def __init__(self, n_estimators: int = 50, learning_rate: float = 1.0, featuresCol: str = "features",
                 labelCol: str = "label", seed: int = 42):
        super().__init__()
        self._set(n_estimators=n_estimators, learning_rate=learning_rate, featuresCol=featuresCol,
                  labelCol=labelCol, seed=seed)

    def _fit(self, dataset: DataFrame) -> AdaBoostModel:
        g = self.getOrDefault
        fcol, lcol = g(self.featuresCol), g(self.labelCol)
        arr = vector_to_array(F.col(fcol))
        base = dataset.select(fcol, F.col(lcol).cast("double").alias("_y"))
        d = len(base.select(arr.alias("a")).first()["a"])
        # Candidate thresholds per feature: up to BINS - 1 approximate quantiles.
        probs = [i / BINS for i in range(1, BINS)]
        q = base.agg(*[F.percentile_approx(arr[f], probs, 10_000).alias(f"q{f}") for f in range(d)]).first()
        thresholds = [sorted(set(q[f"q{f}"] or [])) for f in range(d)]
        bins = F.array(*[F.size(F.filter(F.array(*[F.lit(float(t)) for t in thresholds[f]]).cast("array<double>"),
                                         _below(arr[f]))) if thresholds[f] else F.lit(0)
                         for f in range(d)])
        # The rounds read features from a plain array column, not through the vector UDF.
        data = base.withColumns({"_bins": bins, "_a": arr}).drop(fcol).cache()
        arr = F.col("_a")
        try:
            classes = sorted(r[0] for r in data.select("_y").distinct().collect())
            K = len(classes)
            stumps, alphas = [], []
            lr = g(self.learning_rate)
            for _ in range(g(self.n_estimators)):
                logw = F.lit(0.0)
                for st, a in zip(stumps, alphas):
                    logw = logw + F.when(stump_expr(arr, st) != F.col("_y"), F.lit(a)).otherwise(F.lit(0.0))
                sums = (data.select(F.posexplode("_bins").alias("f", "b"), "_y", F.exp(logw).alias("w"))
                        .groupBy("f", "b", "_y").agg(F.sum("w").alias("w")).collect())
                st, err = _best_stump(sums, d, thresholds, classes)
                if err <= 0:
                    stumps.append(st)
                    alphas.append(1.0)
                    break
                if err >= 1.0 - 1.0 / K:
                    if not stumps:
                        stumps.append(st)
                        alphas.append(1.0)
                    break
                stumps.append(st)
                alphas.append(lr * (math.log((1 - err) / err) + math.log(K - 1)))
        finally:
            data.unpersist()
        model = AdaBoostModel()
        model._set(inputCols=[fcol])
        model._with_state({"classes": classes, "stumps": stumps, "alphas": alphas, "features": fcol})
        return model


BINS = 64


def _below(x: Column):
    def fn(t: Column) -> Column:
        return t < x
    return fn


def _best_stump(sums, d: int, thresholds: list[list[float]], classes: list) -> tuple[dict, float]:
    """The depth-1 split with the lowest weighted Gini impurity, and its weighted error.

    ``sums`` holds the weight per (feature, bin, class); a split at bin j sends
    bins <= j (x <= threshold j) left.  Leaves predict their weighted majority
    class, the smaller class on ties.
    """
    K = len(classes)
    cidx = {c: i for i, c in enumerate(classes)}
    W = np.zeros((d, BINS, K))
    for r in sums:
        W[r["f"], r["b"], cidx[r["_y"]]] += r["w"]
    total = W[0].sum(axis=0)
    tw = total.sum()
    best = None
    for f in range(d):
        left = np.cumsum(W[f], axis=0)[: max(len(thresholds[f]), 0)]
        for j in range(len(left)):
            lw, rw = left[j], total - left[j]
            nl, nr = lw.sum(), rw.sum()
            if nl <= 0 or nr <= 0:
                continue
            gini = nl * (1 - ((lw / nl) ** 2).sum()) + nr * (1 - ((rw / nr) ** 2).sum())
            if best is None or gini < best[0] - 1e-12:
                best = (gini, f, j, lw, rw)
    if best is None:
        k = int(np.argmax(total))
        err = 1.0 - total[k] / tw if tw else 0.0
        return {"feature": 0, "threshold": float("inf"), "left": float(classes[k]),
                "right": float(classes[k])}, err
    _, f, j, lw, rw = best
    kl, kr = int(np.argmax(lw)), int(np.argmax(rw))
    err = (lw.sum() - lw[kl] + rw.sum() - rw[kr]) / tw
    return {"feature": f, "threshold": float(thresholds[f][j]), "left": float(classes[kl]),
            "right": float(classes[kr])}, err
