"""One least-squares model per group of rows, all fitted in a single aggregation.

Rows are summed per group and pair of category values: counts, values, missing
marks and their products. These sums are enough to fill missing numbers with the
group's means, encode its categories and solve its normal equations, so each
model is solved on an executor from a few rows, however many the group has.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.functions.columns import col
from pipewright.operators.linear import min_norm_solve
from pipewright.session import ship_library

MODEL = "n_fit_rows long, feature_order array<string>, means array<double>, coefficients array<double>, weights map<string,double>, intercept double"


def category_key(name: str, value: Column) -> Column:
    """The name of a category's 0/1 column; null has its own, apart from any text."""
    return F.coalesce(F.concat(F.lit(f"{name}="), value), F.lit(name))


def _solve(cells: pd.DataFrame, numeric: list[str], categorical: list[str]) -> tuple:
    """The model of one group from its sums per combination of categories."""
    d = len(numeric)
    size = 2 * d + 2  # one, numbers, missing marks, label
    sums = np.zeros((len(cells), size, size))
    for i, j in combinations_with_replacement(range(size), 2):
        sums[:, i, j] = sums[:, j, i] = cells[f"s{i}_{j}"]
    total = sums.sum(axis=0)
    n = total[0, 0]
    known = n - total[0, d + 1:-1]
    means = np.divide(total[0, 1:d + 1], known, out=np.zeros(d), where=known > 0)
    fill = np.zeros((d + 2, size))  # one, filled numbers, label
    fill[0, 0] = fill[-1, -1] = 1.0
    fill[range(1, d + 1), range(1, d + 1)], fill[range(1, d + 1), range(d + 1, 2 * d + 1)] = 1.0, means
    filled = fill @ sums @ fill.T
    names = sorted({(c, key) for c in categorical for key in cells[c]}, key=lambda x: (categorical.index(x[0]), x[1]))
    has = np.array([(cells[c] == key).to_numpy() for c, key in names], float).reshape(len(names), len(cells))
    both = filled.sum(axis=0)
    hot = np.tensordot(has, filled[:, 0], 1)  # per category: its rows, the sums of its numbers and of its label
    counts = (has * filled[:, 0, 0]) @ has.T
    S = np.block([[both[1:-1, 1:-1], hot[:, 1:-1].T], [hot[:, 1:-1], counts]])
    m = np.concatenate([both[0, 1:-1], hot[:, 0]]) / n
    G = S - n * np.outer(m, m)
    constant = np.diag(G) <= 1e-12 * np.diag(S)  # what rounding leaves of a column without variance
    G[constant], G[:, constant] = 0.0, 0.0
    c = np.concatenate([both[1:-1, -1], hot[:, -1]]) - m * both[0, -1]
    c[constant] = 0.0
    w = min_norm_solve(G, c)
    return (int(n), [*numeric, *[key for _, key in names]], means.tolist(), w[:d].tolist(), {key: float(x) for (_, key), x in zip(names, w[d:])},
            float(both[0, -1] / n - m @ w))


def fit_by_group(df: DataFrame, group: str, numeric: list[str], categorical: list[str], label: str) -> DataFrame:
    """One row per ``group`` with its model: ordinary least squares with intercept, of minimum norm where several fit.

    Rows without a label are left out. Missing numbers get the group's mean, or 0
    where it has none; every exact category value of the group, null included, has
    a 0/1 column.
    """
    ship_library(df.sparkSession)
    values = [F.lit(1.0), *[F.coalesce(col(c).cast("double"), F.lit(0.0)) for c in numeric],
              *[F.when(col(c).isNull(), 1.0).otherwise(0.0) for c in numeric], col(label).cast("double")]
    rows = df.where(col(label).isNotNull()).select(
        col(group).alias(group), *[category_key(c, col(c)).alias(c) for c in categorical], *[v.alias(f"v{i}") for i, v in enumerate(values)])
    cells = rows.groupBy(group, *categorical).agg(
        *[F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"s{i}_{j}") for i, j in combinations_with_replacement(range(len(values)), 2)])

    def solve(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], *_solve(own, numeric, categorical))],
                            columns=[group, "n_fit_rows", "feature_order", "means", "coefficients", "weights", "intercept"])

    return cells.groupBy(group).applyInPandas(solve, f"`{group}` {df.schema[group].dataType.simpleString()}, {MODEL}")


def predict_by_group(numeric: list[Column], categorical: dict[str, Column]) -> Column:
    """The prediction of the model in the row's own columns; unseen categories count as none."""
    total = F.col("intercept")
    for i, x in enumerate(numeric):
        total = total + F.coalesce(x.cast("double"), F.col("means")[i]) * F.col("coefficients")[i]
    for name, value in categorical.items():
        total = total + F.coalesce(F.try_element_at("weights", category_key(name, value)), F.lit(0.0))
    return total
