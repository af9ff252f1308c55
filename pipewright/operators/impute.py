"""Missing-value imputation fitted on training rows and applied to all rows.

Means come from one aggregation, medians from the exact order-statistic
selector, modes from a map-side-combined value count.  NaN and infinities
count as missing throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewright.functions.columns import (FLOATING_TYPES, col, field_type, finite_double,
                                          is_numeric_type, missing)
from pipewright.functions.selection import exact_quantiles
from pipewright.operators.base import ColumnsEstimator, FittedModel


class _FillModel(FittedModel):
    """Replaces missing values by a fitted per-column constant, cast to DOUBLE."""

    stage_name = "impute"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = self.get_state()["fill"]
        out = {}
        for c in self.getInputCols():
            x = finite_double(dataset, c)
            v = fills.get(c)
            out[c] = x if v is None else F.coalesce(x, F.lit(float(v)))
        return dataset.withColumns(out)

    def fitted_params(self):
        return [(self.stage_name, c, "fill", v) for c, v in self.get_state()["fill"].items()]


class MeanImputerModel(_FillModel):
    stage_name = "impute_mean"


class MeanImputer(ColumnsEstimator):
    """Fill numeric columns with their mean over the fit rows' finite values."""

    model_class = MeanImputerModel

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        cols = [c for c in self._present(dataset) if is_numeric_type(field_type(dataset, c))]
        row = dataset.agg(*[F.avg(finite_double(dataset, c)).alias(f"m{i}")
                            for i, c in enumerate(cols)]).collect()[0] if cols else {}
        return self._make(cols, {"fill": {c: row[f"m{i}"] for i, c in enumerate(cols)}})


class MedianImputerModel(_FillModel):
    stage_name = "impute_median"


class MedianImputer(ColumnsEstimator):
    """Fill numeric columns with the exact (interpolated) median of the fit rows."""

    model_class = MedianImputerModel

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = [c for c in self._present(dataset) if is_numeric_type(field_type(dataset, c))]
        med = exact_quantiles(dataset, {c: finite_double(dataset, c) for c in cols}, [0.5])
        return self._make(cols, {"fill": {c: med[c][0] for c in cols}})


class ModeImputerModel(FittedModel):
    """Fills nulls (and NaN) with the fitted mode; column types are kept."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        modes = self.get_state()["mode"]
        out = {}
        for c in self.getInputCols():
            dt = field_type(dataset, c)
            x = col(c)
            if isinstance(dt, FLOATING_TYPES):
                x = F.when(F.isnan(col(c)), F.lit(None).cast(dt)).otherwise(col(c))
            out[c] = F.coalesce(x, F.lit(modes[c]).cast(dt))
        return dataset.withColumns(out)

    def fitted_params(self):
        return [("impute_mode", c, v, None) if isinstance(v, str) else ("impute_mode", c, "fill", v)
                for c, v in self.get_state()["mode"].items()]


class ModeImputer(ColumnsEstimator):
    """Fill every selected column with its most frequent fit value, smallest on ties.

    Numbers compare numerically, text by code point; a column with no value
    gets 0 (or '0' for text).
    """

    model_class = ModeImputerModel

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        cols = self._present(dataset)
        parts = []
        for c in cols:
            dt = field_type(dataset, c)
            numeric = is_numeric_type(dt)
            v = F.when(~missing(col(c), dt), col(c))
            parts.append(F.struct(F.lit(c).alias("c"),
                                  (v.cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
                                  (F.lit(None).cast("string") if numeric else v.cast("string")).alias("txt")))
        counts = (dataset.select(F.explode(F.array(*parts)).alias("s")).select("s.*")
                  .where(F.col("num").isNotNull() | F.col("txt").isNotNull())
                  .groupBy("c", "num", "txt").count())
        best = (counts.groupBy("c")
                .agg(F.min_by(F.struct("num", "txt"),
                              F.struct((-F.col("count")).alias("k"), F.col("num"), F.col("txt"))).alias("v"))
                .collect())
        found = {r["c"]: r["v"] for r in best}
        modes = {}
        for c in cols:
            dt = field_type(dataset, c)
            v = found.get(c)
            if is_numeric_type(dt):
                m = v["num"] if v is not None else 0.0
                modes[c] = int(m) if not isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)) else m
            else:
                modes[c] = v["txt"] if v is not None else "0"
        return self._make(cols, {"mode": modes})
