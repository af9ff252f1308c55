"""Least squares, ridge, lasso and elastic net from the centred Gram matrix.

For tall, narrow data the sufficient statistics of every squared-loss linear
model are the feature means, the centred Gram matrix X'X and X'y: one
distributed pass (per-partition NumPy blocks merged on the driver) reduces
any number of rows to a d x d matrix.  The small
solve runs on the driver: the minimum-norm least-squares solution (so
collinear one-hot columns give a well-defined answer), ridge by a linear
solve, and lasso/elastic net by coordinate descent on the Gram matrix.  The
intercept is never penalised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.operators.base import FittedModel, HasState


def gram_statistics(df: DataFrame, features: str, label: str, d: int) -> dict:
    """n, feature means, label mean, centred X'X, X'y and y'y in one distributed pass.

    Each partition reduces its rows to (n, means, centred cross-products) with
    NumPy; the driver merges the partials with the parallel update of Chan,
    Golub and LeVeque, so only d x d numbers per partition leave the executors.
    """
    data = df.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))

    def partial(batches):
        n, mx, my = 0, np.zeros(d), 0.0
        G, c, yy = np.zeros((d, d)), np.zeros(d), 0.0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.stack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy(dtype=float)
            m = len(y)
            bx, by = X.mean(axis=0), y.mean()
            Xc, yc = X - bx, y - by
            bG, bc, byy = Xc.T @ Xc, Xc.T @ yc, yc @ yc
            tot = n + m
            dx, dy = bx - mx, by - my
            G += bG + np.outer(dx, dx) * n * m / tot
            c += bc + dx * dy * n * m / tot
            yy += byy + dy * dy * n * m / tot
            mx += dx * m / tot
            my += dy * m / tot
            n = tot
        yield pd.DataFrame({"n": [n], "mx": [mx.tolist()], "my": [my], "G": [G.ravel().tolist()],
                            "c": [c.tolist()], "yy": [yy]})

    parts = data.mapInPandas(partial, "n long, mx array<double>, my double, G array<double>, "
                                      "c array<double>, yy double").collect()
    n, mx, my = 0, np.zeros(d), 0.0
    G, c, yy = np.zeros((d, d)), np.zeros(d), 0.0
    for p in parts:
        m = p["n"]
        if not m:
            continue
        bx, by = np.array(p["mx"]), p["my"]
        tot = n + m
        dx, dy = bx - mx, by - my
        G += np.array(p["G"]).reshape(d, d) + np.outer(dx, dx) * n * m / tot
        c += np.array(p["c"]) + dx * dy * n * m / tot
        yy += p["yy"] + dy * dy * n * m / tot
        mx += dx * m / tot
        my += dy * m / tot
        n = tot
    if not n:
        raise ValueError("no training rows")
    return {"n": n, "mx": mx, "my": my, "G": G, "c": c, "yy": yy}


def _scales(G: np.ndarray) -> np.ndarray:
    s = np.sqrt(np.clip(np.diag(G), 0, None))
    s[s == 0] = 1.0
    return s


def min_norm_solve(G: np.ndarray, c: np.ndarray, rel_cutoff: float = 1e-10) -> np.ndarray:
    """Minimum-norm w with G w = c, computed in correlation scale for accuracy."""
    s = _scales(G)
    S = G / np.outer(s, s)
    lam, V = np.linalg.eigh(S)
    keep = lam > rel_cutoff * max(lam.max(), 1e-300)
    u0 = V[:, keep] @ ((V[:, keep].T @ (c / s)) / lam[keep])
    w0 = u0 / s
    if keep.all():
        return w0
    N = V[:, ~keep] / s[:, None]
    coef, *_ = np.linalg.lstsq(N, w0, rcond=None)
    return w0 - N @ coef


def ridge_solve(G: np.ndarray, c: np.ndarray, alpha: float) -> np.ndarray:
    s = _scales(G)
    A = G / np.outer(s, s) + np.diag(alpha / s ** 2)
    return np.linalg.solve(A, c / s) / s


def coordinate_descent(G: np.ndarray, c: np.ndarray, n: int, alpha: float, l1_ratio: float,
                       max_sweeps: int = 20_000, tol: float = 1e-12) -> np.ndarray:
    """Minimise ||y - Xw||^2/(2n) + alpha*l1*|w|_1 + alpha*(1-l1)/2*||w||^2 on the Gram matrix."""
    d = len(c)
    w = np.zeros(d)
    l1 = n * alpha * l1_ratio
    l2 = n * alpha * (1.0 - l1_ratio)

    def objective(w):
        return 0.5 * (w @ G @ w) - c @ w + l1 * np.abs(w).sum() + 0.5 * l2 * (w @ w)

    prev = objective(w)
    for _ in range(max_sweeps):
        for j in range(d):
            denom = G[j, j] + l2
            if denom <= 0:
                w[j] = 0.0
                continue
            rho = c[j] - G[j] @ w + G[j, j] * w[j]
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / denom
        cur = objective(w)
        if abs(prev - cur) <= tol * max(abs(cur), 1.0):
            break
        prev = cur
    return w


class LinearModel(FittedModel):
    """prediction = intercept + coefficients . features (a single projection)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        arr = vector_to_array(F.col(st["features"]))
        pred = F.lit(st["intercept"])
        for i, w in enumerate(st["coef"]):
            if w != 0.0:
                pred = pred + arr[i] * F.lit(w)
        return dataset.withColumn(st["prediction"], pred)

    def coefficients(self) -> list[float]:
        return self.get_state()["coef"]

    def intercept(self) -> float:
        return self.get_state()["intercept"]


class LeastSquares(Estimator, HasState, DefaultParamsReadable, DefaultParamsWritable):
    """Squared-loss linear regression: method 'ols', 'ridge', 'lasso' or 'elastic_net'."""

    method = Param(Params._dummy(), "method", "ols, ridge, lasso or elastic_net", TypeConverters.toString)
    alpha = Param(Params._dummy(), "alpha", "penalty strength", TypeConverters.toFloat)
    l1_ratio = Param(Params._dummy(), "l1_ratio", "share of the L1 penalty", TypeConverters.toFloat)
    featuresCol = Param(Params._dummy(), "featuresCol", "vector column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "vector size", TypeConverters.toInt)

    def __init__(self, numFeatures: int = 0, method: str = "ols", alpha: float = 1.0,
                 l1_ratio: float = 0.5, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction"):
        super().__init__()
        if method not in ("ols", "ridge", "lasso", "elastic_net"):
            raise ValueError(f"unknown method {method}")
        self._set(method=method, alpha=alpha, l1_ratio=l1_ratio, featuresCol=featuresCol,
                  labelCol=labelCol, predictionCol=predictionCol, numFeatures=numFeatures)

    def _fit(self, dataset: DataFrame) -> LinearModel:
        g = self.getOrDefault
        d = g(self.numFeatures)
        st = gram_statistics(dataset, g(self.featuresCol), g(self.labelCol), d)
        method, alpha = g(self.method), g(self.alpha)
        if method == "ols":
            w = min_norm_solve(st["G"], st["c"])
        elif method == "ridge":
            w = ridge_solve(st["G"], st["c"], alpha)
        elif method == "lasso":
            w = coordinate_descent(st["G"], st["c"], st["n"], alpha, 1.0)
        else:
            w = coordinate_descent(st["G"], st["c"], st["n"], alpha, g(self.l1_ratio))
        b = st["my"] - float(st["mx"] @ w)
        model = LinearModel()
        model._set(inputCols=[g(self.featuresCol)])
        model._with_state({"coef": [float(v) for v in w], "intercept": b,
                           "features": g(self.featuresCol), "prediction": g(self.predictionCol),
                           "n_fit_rows": st["n"]})
        return model
