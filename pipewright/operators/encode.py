"""Categorical encoders fitted on training rows.

Categories are the distinct exact values seen at fit time, compared as text,
with null as its own category 'nan'; they sort by code point with 'nan'
last.  The category lists and code maps are small fitted state, applied as
literal maps inside the projection (no join).
"""

from __future__ import annotations

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.functions.columns import (category_text, col, field_type, finite_double,
                                          is_numeric_type, map_literal, sort_categories)
from pipewright.operators.base import ColumnsEstimator, FittedModel

# Above this many categories per column a literal map is no longer sensible.
MAX_CATEGORIES = 50_000


def fit_categories(dataset: DataFrame, cols: list[str], null_category: bool = True) -> dict[str, list[str]]:
    """Sorted distinct category texts per column, in one map-side-combined pass.

    With ``null_category`` null is the category 'nan' (sorted last); without
    it nulls are left out.
    """
    if not cols:
        return {}
    text = category_text if null_category else (lambda c: c.cast("string"))
    parts = [F.struct(F.lit(c).alias("c"), text(col(c)).alias("v")) for c in cols]
    rows = (dataset.select(F.explode(F.array(*parts)).alias("s")).select("s.c", "s.v")
            .distinct().groupBy("c").agg(F.count("*").alias("n")).collect())
    too_many = [r["c"] for r in rows if r["n"] > MAX_CATEGORIES]
    if too_many:
        raise ValueError(f"columns {too_many} have more than {MAX_CATEGORIES} categories; "
                         f"hash or bucket them before one-hot or label encoding")
    found = {c: [] for c in cols}
    for r in (dataset.select(F.explode(F.array(*parts)).alias("s")).select("s.c", "s.v")
              .where(F.col("v").isNotNull()).distinct().collect()):
        found[r["c"]].append(r["v"])
    return {c: sort_categories(v) for c, v in found.items()}


class OneHotEncoderModel(FittedModel):
    """Replaces each column by 0.0/1.0 columns, one per fitted category, appended at the end.

    ``names`` holds the display names ``{column}_{category}``; the physical
    columns get unique safe names so that case-insensitive resolution never
    merges two categories.  Unseen values give all zeros.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        new = {}
        for c in self.getInputCols():
            t = category_text(col(c))
            for cat, phys in zip(st["categories"][c], st["physical"][c]):
                new[phys] = F.when(t == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0))
        return dataset.select("*", *[v.alias(k) for k, v in new.items()]).drop(*self.getInputCols())

    def output_columns(self) -> list[str]:
        st = self.get_state()
        return [p for c in self.getInputCols() for p in st["physical"][c]]

    def display_names(self) -> list[str]:
        st = self.get_state()
        return [f"{c}_{cat}" for c in self.getInputCols() for cat in st["categories"][c]]

    def hot_column(self, c: str):
        """Expression naming the display column holding 1.0 for ``c`` (null when unseen)."""
        cats = self.get_state()["categories"][c]
        mapping = {cat: f"{c}_{cat}" for cat in cats}
        return F.try_element_at(map_literal(mapping, "string"), category_text(col(c)))

    def fitted_params(self):
        st = self.get_state()
        return [("onehot", c, cat, float(i)) for c in self.getInputCols()
                for i, cat in enumerate(st["categories"][c])]


class OneHotEncoder(ColumnsEstimator):
    model_class = OneHotEncoderModel

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        cols = self._present(dataset)
        cats = fit_categories(dataset, cols)
        physical = {c: [f"__oh{i}_{j}" for j in range(len(cats[c]))] for i, c in enumerate(cols)}
        return self._make(cols, {"categories": cats, "physical": physical})


class _CodeModel(FittedModel):
    unseen: float = 0.0
    out_type = "int"
    stage_name = "label"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cats = self.get_state()["categories"]
        out = {}
        for c in self.getInputCols():
            mapping = {cat: i for i, cat in enumerate(cats[c])}
            code = F.try_element_at(map_literal(mapping, self.out_type), category_text(col(c)))
            out[c] = F.coalesce(code, F.lit(self.unseen).cast(self.out_type))
        return dataset.withColumns(out)

    def fitted_params(self):
        cats = self.get_state()["categories"]
        return [(self.stage_name, c, cat, float(i)) for c in self.getInputCols()
                for i, cat in enumerate(cats[c])]


class LabelEncoderModel(_CodeModel):
    """0-based integer codes in sorted category order; unseen values get 0."""


class HasNullCategory(Params):
    null_category = Param(Params._dummy(), "null_category", "treat null as the category 'nan'",
                          typeConverter=TypeConverters.toBoolean)


class LabelEncoder(ColumnsEstimator, HasNullCategory):
    model_class = LabelEncoderModel

    def __init__(self, inputCols: list[str] | None = None, null_category: bool = True):
        super().__init__(inputCols)
        self._set(null_category=null_category)

    def _fit(self, dataset: DataFrame):
        cols = self._present(dataset)
        cats = fit_categories(dataset, cols, self.getOrDefault(self.null_category))
        return self._make(cols, {"categories": cats})


class OrdinalEncoderModel(_CodeModel):
    """The same codes as doubles; unseen values get -1.0."""
    unseen = -1.0
    out_type = "double"
    stage_name = "ordinal"


class OrdinalEncoder(LabelEncoder):
    model_class = OrdinalEncoderModel


class HasTarget(Params):
    target = Param(Params._dummy(), "target", "target column", typeConverter=TypeConverters.toString)


class TargetMeanEncoderModel(FittedModel):
    """Category -> mean training target; null or unseen categories get the global mean."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        out = {}
        for c in self.getInputCols():
            code = F.try_element_at(map_literal(st["means"][c], "double"), col(c).cast("string"))
            out[c] = F.coalesce(code, F.lit(st["global"]).cast("double"))
        return dataset.withColumns(out)

    def fitted_params(self):
        st = self.get_state()
        rows = [("target_mean", c, k, v) for c in self.getInputCols() for k, v in st["means"][c].items()]
        return rows + [("target_mean", "*", "global_mean", st["global"])]


class TargetMeanEncoder(ColumnsEstimator, HasTarget):
    """Mean of the target per exact category over the fit rows with a target; no smoothing."""

    model_class = TargetMeanEncoderModel

    def __init__(self, inputCols: list[str] | None = None, target: str | None = None):
        super().__init__(inputCols)
        if target is not None:
            self._set(target=target)

    def _fit(self, dataset: DataFrame):
        if not self.isDefined(self.target) or self.getOrDefault(self.target) not in dataset.columns:
            raise ValueError("target encoding needs an existing target column")
        tgt = self.getOrDefault(self.target)
        cols = [c for c in self._present(dataset) if c != tgt]
        y = finite_double(dataset, tgt)
        fit = dataset.where(y.isNotNull())
        glob = fit.agg(F.avg(finite_double(fit, tgt))).collect()[0][0]
        parts = [F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v")) for c in cols]
        rows = (fit.select(finite_double(fit, tgt).alias("y"), F.explode(F.array(*parts)).alias("s"))
                .select("s.c", "s.v", "y").where(F.col("v").isNotNull())
                .groupBy("c", "v").agg(F.avg("y").alias("m"), F.count("*").alias("n")).collect())
        means = {c: {} for c in cols}
        for r in rows:
            means[r["c"]][r["v"]] = r["m"]
        big = [c for c in cols if len(means[c]) > MAX_CATEGORIES]
        if big:
            raise ValueError(f"columns {big} have more than {MAX_CATEGORIES} categories")
        return self._make(cols, {"means": means, "global": glob})


def encode_target_labels(df: DataFrame, target: str) -> DataFrame:
    """Class list of a target column: label text, 0-based code and row count.

    Classes sort in the column's own type (numbers numerically, text by code point).
    """
    dt = field_type(df, target)
    counts = df.where(col(target).isNotNull()).groupBy(col(target).alias("_v")).count()
    rows = counts.collect()
    rows.sort(key=lambda r: r["_v"])
    if is_numeric_type(dt):
        labels = [(str(r["_v"]), i, r["count"]) for i, r in enumerate(rows)]
    else:
        labels = [(r["_v"], i, r["count"]) for i, r in enumerate(rows)]
    return df.sparkSession.createDataFrame(labels, "label string, code int, n_rows bigint")
