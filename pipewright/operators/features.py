"""Feature preparation shared by the models: fill, one-hot, assemble.

``fit_array_features`` fits a ``PipelineModel`` that turns raw rows into a
``features`` vector with a known, named column order: mean fill, one-hot as
one array column, and an optionally standardised assembly.  Every stage is a
column expression, so the same fitted pipeline scores batches and streams.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.functions.columns import category_text, col, map_literal
from pipewright.operators.base import ColumnsEstimator, FittedModel
from pipewright.operators.encode import fit_categories
from pipewright.operators.impute import MeanImputer


class HasOutputCol(Params):
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)


def _hot_at(idx):
    def fn(i):
        return F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0))
    return fn


class OneHotArrayModel(FittedModel):
    """One-hot as a single ARRAY<DOUBLE> column: per input column, the position of the
    value's category is 1.0 and the rest 0.0 (all zeros when unseen).

    The expression size does not grow with the number of categories: a literal
    map gives the category index and ``transform(sequence(...))`` builds the
    block, so wide encodings keep small plans and compact generated code.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        blocks = []
        for c in self.getInputCols():
            cats = st["categories"][c]
            idx = F.try_element_at(map_literal({cat: i for i, cat in enumerate(cats)}, "int"),
                                   category_text(col(c)))
            blocks.append(F.transform(F.sequence(F.lit(0), F.lit(len(cats) - 1)), _hot_at(idx)))
        arr = F.concat(*blocks) if len(blocks) > 1 else blocks[0]
        return dataset.withColumn(st["output"], arr)

    def output_size(self) -> int:
        return sum(len(v) for v in self.get_state()["categories"].values())

    def display_names(self) -> list[str]:
        st = self.get_state()
        return [f"{c}_{cat}" for c in self.getInputCols() for cat in st["categories"][c]]

    def hot_column(self, c: str):
        cats = self.get_state()["categories"][c]
        return F.try_element_at(map_literal({cat: f"{c}_{cat}" for cat in cats}, "string"), category_text(col(c)))

    def fitted_params(self):
        st = self.get_state()
        return [("onehot", c, cat, float(i)) for c in self.getInputCols()
                for i, cat in enumerate(st["categories"][c])]


class OneHotArray(ColumnsEstimator, HasOutputCol):
    model_class = OneHotArrayModel

    def __init__(self, inputCols=None, outputCol: str = "_onehot"):
        super().__init__(inputCols)
        self._set(outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> OneHotArrayModel:
        cols = self._present(dataset)
        return self._make(cols, {"categories": fit_categories(dataset, cols),
                                 "output": self.getOrDefault(self.outputCol)})


class ArrayAssemblerModel(FittedModel):
    """features = numeric columns (as DOUBLE) followed by an array column, optionally
    standardised element-wise, as an ML vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        arr = F.array(*[col(c).cast("double") for c in st["numeric"]])
        if st.get("array"):
            arr = F.concat(arr, F.col(st["array"]))
        if st.get("mean") is not None:
            mean = F.array(*[F.lit(float(v)) for v in st["mean"]])
            scale = F.array(*[F.lit(float(v)) for v in st["scale"]])
            arr = F.zip_with(F.zip_with(arr, mean, lambda x, m: x - m), scale, lambda x, s: x / s)
        return dataset.withColumn(st["output"], array_to_vector(arr))

    def fitted_params(self):
        st = self.get_state()
        if st.get("mean") is None:
            return []
        return ([("standard", n, "mean", m) for n, m in zip(st["names"], st["mean"])]
                + [("standard", n, "scale", s) for n, s in zip(st["names"], st["scale"])])


class FeatureVectorModel(FittedModel):
    """``output``: the input columns followed by the elements of the ``arrays`` columns, as one ML vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        numbers = F.array(*[col(c).cast("double") for c in self.getInputCols()])
        return dataset.withColumn(st["output"], array_to_vector(F.concat(numbers, *[col(a) for a in st["arrays"]])))


class VectorStandardizerModel(FittedModel):
    """``output``: the input vector less ``mean``, divided by ``scale``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        mean, scale = (F.array(*map(F.lit, st[k])) for k in ("mean", "scale"))
        centred = F.zip_with(vector_to_array(col(self.getInputCols()[0])), mean, lambda x, m: x - m)
        return dataset.withColumn(st["output"], array_to_vector(F.zip_with(centred, scale, lambda x, s: x / s)))


class VectorStandardizer(ColumnsEstimator):
    """Standardise a vector column with the mean and population deviation of the fit rows; a deviation of 0 counts as 1."""

    def __init__(self, vector_col: str, output: str):
        super().__init__([vector_col])
        self.output = output

    def _fit(self, dataset: DataFrame) -> VectorStandardizerModel:
        s = dataset.select(Summarizer.metrics("mean", "variance", "count").summary(col(self.getInputCols()[0])).alias("s")).first()["s"]
        deviation = np.sqrt(np.clip(s["variance"].toArray() * (s["count"] - 1) / s["count"], 0.0, None))
        model = VectorStandardizerModel()
        model._set(inputCols=self.getInputCols())
        model._with_state({"mean": s["mean"].toArray().tolist(), "scale": np.where(deviation == 0, 1.0, deviation).tolist(), "output": self.output})
        return model


def fit_array_features(train: DataFrame, numeric: list[str], categorical: list[str],
                       standardize: bool = False, output: str = "features") -> tuple[PipelineModel, list[str]]:
    """Mean fill, array one-hot and (optionally standardised) assembly, fitted on ``train``.

    Standardisation uses the training mean and population deviation of every
    feature (a deviation of 0 becomes 1), from one ``Summarizer`` pass.
    """
    imp = MeanImputer(numeric).fit(train)
    cur = imp.transform(train)
    onehot = OneHotArray(categorical, "_onehot").fit(cur)
    cur = onehot.transform(cur)
    names = list(numeric) + onehot.display_names()
    asm = ArrayAssemblerModel()
    state = {"numeric": list(numeric), "array": "_onehot" if categorical else None,
             "output": output, "names": names, "mean": None, "scale": None}
    asm._set(inputCols=list(numeric))
    asm._with_state(state)
    if standardize:
        raw = asm.transform(cur)
        r = raw.select(Summarizer.metrics("mean", "variance", "count").summary(F.col(output)).alias("s")).first()["s"]
        n = float(r["count"])
        mean = np.array(r["mean"].toArray())
        var = np.clip(np.array(r["variance"].toArray()) * (n - 1) / n, 0.0, None) if n > 1 else np.zeros_like(mean)
        std = np.sqrt(var)
        std[std == 0] = 1.0
        state = dict(state, mean=mean.tolist(), scale=std.tolist())
        asm = ArrayAssemblerModel()
        asm._set(inputCols=list(numeric))
        asm._with_state(state)
    return PipelineModel([imp, onehot, asm]), names
