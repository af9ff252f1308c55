"""Column scalers fitted on training rows, and the stateless row normaliser.

Statistics ignore null, NaN and infinite values; a zero divisor becomes 1;
non-finite inputs give null.  Columns are replaced in place as DOUBLE.
"""

from __future__ import annotations

import math

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.functions.columns import col, field_type, finite_double, is_numeric_type
from pipewright.functions.selection import exact_quantiles
from pipewright.operators.base import ColumnsEstimator, FittedModel, StatelessTransformer


class _AffineModel(FittedModel):
    """x -> (x - shift) / scale * mult + add, per column."""

    stage_name = "scale"
    keys: tuple[str, str] = ("shift", "scale")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        out = {}
        for c in self.getInputCols():
            p = st["cols"][c]
            x = finite_double(dataset, c)
            y = (x - F.lit(p["shift"])) / F.lit(p["scale"])
            if p.get("mult", 1.0) != 1.0 or p.get("add", 0.0) != 0.0:
                y = y * F.lit(p.get("mult", 1.0)) + F.lit(p.get("add", 0.0))
            out[c] = y
        return dataset.withColumns(out)

    def fitted_params(self):
        st = self.get_state()["cols"]
        rows = []
        for c in self.getInputCols():
            for k in self.keys:
                rows.append((self.stage_name, c, k, st[c]["export"][k]))
        return rows


def _numeric(est: ColumnsEstimator, dataset: DataFrame) -> list[str]:
    return [c for c in est._present(dataset) if is_numeric_type(field_type(dataset, c))]


def _nz(v: float | None) -> float:
    return 1.0 if v is None or v == 0 or math.isnan(v) else v


class StandardScalerModel(_AffineModel):
    stage_name = "standard"
    keys = ("mean", "scale")


class StandardScaler(ColumnsEstimator):
    """(x - mean) / population std."""

    model_class = StandardScalerModel

    def _fit(self, dataset: DataFrame):
        cols = _numeric(self, dataset)
        aggs = []
        for i, c in enumerate(cols):
            x = finite_double(dataset, c)
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        r = dataset.agg(*aggs).collect()[0] if cols else None
        st = {}
        for i, c in enumerate(cols):
            m, s = r[f"m{i}"], _nz(r[f"s{i}"])
            st[c] = {"shift": m if m is not None else 0.0, "scale": s,
                     "export": {"mean": m, "scale": s}}
        return self._make(cols, {"cols": st})


class HasFeatureRange(Params):
    range_min = Param(Params._dummy(), "range_min", "lower end of the output range",
                      typeConverter=TypeConverters.toFloat)
    range_max = Param(Params._dummy(), "range_max", "upper end of the output range",
                      typeConverter=TypeConverters.toFloat)


class MinMaxScalerModel(_AffineModel):
    stage_name = "minmax"
    keys = ("data_min", "data_max")


class MinMaxScaler(ColumnsEstimator, HasFeatureRange):
    """lo + (x - min) / (max - min) * (hi - lo); a constant column divides by 1; not clipped."""

    model_class = MinMaxScalerModel

    def __init__(self, inputCols=None, feature_range=(0.0, 1.0)):
        super().__init__(inputCols)
        self._set(range_min=float(feature_range[0]), range_max=float(feature_range[1]))

    def _fit(self, dataset: DataFrame):
        cols = _numeric(self, dataset)
        lo_r, hi_r = self.getOrDefault(self.range_min), self.getOrDefault(self.range_max)
        aggs = []
        for i, c in enumerate(cols):
            x = finite_double(dataset, c)
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        r = dataset.agg(*aggs).collect()[0] if cols else None
        st = {}
        for i, c in enumerate(cols):
            lo, hi = r[f"lo{i}"], r[f"hi{i}"]
            rng = (hi - lo) if lo is not None and hi > lo else 1.0
            st[c] = {"shift": lo if lo is not None else 0.0, "scale": rng,
                     "mult": hi_r - lo_r, "add": lo_r,
                     "export": {"data_min": lo, "data_max": hi}}
        return self._make(cols, {"cols": st})


class HasApprox(Params):
    approx = Param(Params._dummy(), "approx", "use sketch quantiles instead of exact ones",
                   typeConverter=TypeConverters.toBoolean)


class RobustScalerModel(_AffineModel):
    stage_name = "robust"
    keys = ("center", "scale")


class RobustScaler(ColumnsEstimator, HasApprox):
    """(x - median) / (q75 - q25).  Exact by default; ``approx=True`` uses
    ``percentile_approx`` (bounded memory, rank error about 1/10000)."""

    model_class = RobustScalerModel

    def __init__(self, inputCols=None, approx: bool = False):
        super().__init__(inputCols)
        self._set(approx=approx)

    def _fit(self, dataset: DataFrame):
        cols = _numeric(self, dataset)
        probs = [0.25, 0.5, 0.75]
        if self.getOrDefault(self.approx):
            r = dataset.agg(*[F.percentile_approx(finite_double(dataset, c), probs, 10_000).alias(f"q{i}")
                              for i, c in enumerate(cols)]).collect()[0]
            qs = {c: (r[f"q{i}"] or [None] * 3) for i, c in enumerate(cols)}
        else:
            qs = exact_quantiles(dataset, {c: finite_double(dataset, c) for c in cols}, probs)
        st = {}
        for c in cols:
            q25, q50, q75 = qs[c]
            scale = _nz(None if q25 is None else q75 - q25)
            st[c] = {"shift": q50 if q50 is not None else 0.0, "scale": scale,
                     "export": {"center": q50, "scale": scale}}
        return self._make(cols, {"cols": st})


class MaxAbsScalerModel(_AffineModel):
    stage_name = "maxabs"
    keys = ("max_abs", "scale")


class MaxAbsScaler(ColumnsEstimator):
    """x / max(|x|)."""

    model_class = MaxAbsScalerModel

    def _fit(self, dataset: DataFrame):
        cols = _numeric(self, dataset)
        r = dataset.agg(*[F.max(F.abs(finite_double(dataset, c))).alias(f"a{i}")
                          for i, c in enumerate(cols)]).collect()[0] if cols else None
        st = {}
        for i, c in enumerate(cols):
            a = r[f"a{i}"]
            st[c] = {"shift": 0.0, "scale": _nz(a), "export": {"max_abs": a, "scale": _nz(a)}}
        return self._make(cols, {"cols": st})


class HasNorm(Params):
    norm = Param(Params._dummy(), "norm", "l1, l2 or max", typeConverter=TypeConverters.toString)


class RowNormalizer(StatelessTransformer, HasNorm):
    """Divide each row's chosen columns by their l1, l2 or max norm, computed once
    from the inputs; a row with a null is null, a zero row is unchanged."""

    def __init__(self, inputCols=None, norm: str = "l2"):
        super().__init__(inputCols)
        if norm not in ("l1", "l2", "max"):
            raise ValueError("norm must be l1, l2 or max")
        self._set(norm=norm)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        xs = [col(c).cast("double") for c in cols]
        norm = self.getOrDefault(self.norm)
        if norm == "l2":
            n = F.sqrt(sum((x * x for x in xs), F.lit(0.0)))
        elif norm == "l1":
            n = sum((F.abs(x) for x in xs), F.lit(0.0))
        else:
            n = F.greatest(*[F.abs(x) for x in xs]) if len(xs) > 1 else F.abs(xs[0])
        any_null = F.lit(False)
        for x in xs:
            any_null = any_null | x.isNull()
        out = {}
        for c, x in zip(cols, xs):
            out[c] = F.when(any_null, F.lit(None).cast("double")).when(n == 0, x).otherwise(x / n)
        return dataset.withColumns(out)
