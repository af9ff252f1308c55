"""Naive Bayes classifiers from per-class sums.

Fitting is one ``groupBy(label)`` aggregation of per-feature means and
variances (Gaussian) or sums (multinomial); the result has one row per class.
Scoring is a projection: a joint log-likelihood expression per class and an
arg-max that prefers the smaller class on exact ties.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.operators.base import FittedModel


class _NBParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "vector column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "vector size", TypeConverters.toInt)
    smoothing = Param(Params._dummy(), "smoothing", "variance or count smoothing", TypeConverters.toFloat)


def argmax_class(scores: list[Column], classes: list) -> Column:
    """The class with the largest score; the earlier (smaller) class on exact ties."""
    best = F.greatest(*[F.struct(s.alias("s"), F.lit(-i).alias("i")) for i, s in enumerate(scores)]) \
        if len(scores) > 1 else F.struct(scores[0].alias("s"), F.lit(0).alias("i"))
    idx = -best["i"]
    mapping = F.array(*[F.lit(c) for c in classes])
    return F.element_at(mapping, idx + 1)


class NaiveBayesModel(FittedModel):
    def _scores(self, arr: Column) -> list[Column]:
        st = self.get_state()
        out = []
        for k in range(len(st["classes"])):
            s = F.lit(st["log_prior"][k])
            if st["kind"] == "gaussian":
                for f, (mu, var) in enumerate(zip(st["mean"][k], st["var"][k])):
                    s = s + F.lit(-0.5 * math.log(2 * math.pi * var)) - (arr[f] - F.lit(mu)) ** 2 / F.lit(2 * var)
            else:
                for f, lp in enumerate(st["log_prob"][k]):
                    s = s + arr[f] * F.lit(lp)
            out.append(s)
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        arr = vector_to_array(F.col(st["features"]))
        return dataset.withColumn("prediction", argmax_class(self._scores(arr), st["classes"]))


class _NaiveBayes(Estimator, _NBParams, DefaultParamsReadable, DefaultParamsWritable):
    kind = "gaussian"

    def __init__(self, numFeatures: int = 0, featuresCol: str = "features", labelCol: str = "label",
                 smoothing: float | None = None):
        super().__init__()
        default = 1e-9 if self.kind == "gaussian" else 1.0
        self._set(numFeatures=numFeatures, featuresCol=featuresCol, labelCol=labelCol,
                  smoothing=default if smoothing is None else smoothing)

    def _fit(self, dataset: DataFrame) -> NaiveBayesModel:
        g = self.getOrDefault
        d, lab = g(self.numFeatures), F.col(g(self.labelCol))
        arr = vector_to_array(F.col(g(self.featuresCol)))
        if self.kind == "gaussian":
            aggs = [F.count("*").alias("n")]
            aggs += [F.avg(arr[f]).alias(f"m{f}") for f in range(d)]
            aggs += [F.var_pop(arr[f]).alias(f"v{f}") for f in range(d)]
        else:
            aggs = [F.count("*").alias("n")] + [F.sum(arr[f]).alias(f"s{f}") for f in range(d)]
        rows = sorted(dataset.groupBy(lab.alias("_c")).agg(*aggs).collect(), key=lambda r: r["_c"])
        if not rows:
            raise ValueError("no training rows")
        n = sum(r["n"] for r in rows)
        classes = [r["_c"] for r in rows]
        state = {"kind": self.kind, "classes": classes, "features": g(self.featuresCol),
                 "log_prior": [math.log(r["n"] / n) for r in rows]}
        if self.kind == "gaussian":
            glob = dataset.agg(*[F.var_pop(arr[f]).alias(f"v{f}") for f in range(d)]).collect()[0]
            eps = g(self.smoothing) * max((glob[f"v{f}"] or 0.0) for f in range(d))
            state["mean"] = [[r[f"m{f}"] for f in range(d)] for r in rows]
            state["var"] = [[(r[f"v{f}"] or 0.0) + eps for f in range(d)] for r in rows]
        else:
            alpha = g(self.smoothing)
            probs = []
            for r in rows:
                sums = [r[f"s{f}"] or 0.0 for f in range(d)]
                total = sum(sums) + alpha * d
                probs.append([math.log((s + alpha) / total) for s in sums])
            state["log_prob"] = probs
        model = NaiveBayesModel()
        model._set(inputCols=[g(self.featuresCol)])
        model._with_state(state)
        return model


class GaussianNB(_NaiveBayes):
    """Class priors, per-class means and population variances plus var_smoothing x max variance."""
    kind = "gaussian"


class MultinomialNB(_NaiveBayes):
    """Count model with additive (Laplace) smoothing of the feature probabilities."""
    kind = "multinomial"
