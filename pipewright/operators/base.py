"""Base classes for fitted transforms.

A fitted transform is a ``pyspark.ml`` Estimator/Model pair.  The fitted
state is small and bounded (means, category lists, bounds) and is kept as a
JSON string param, so ``Pipeline``/``PipelineModel`` persistence works
unchanged and every ``transform`` is a plain column expression: no join, no
UDF, and therefore usable on streaming DataFrames too.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class HasState(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON text",
                  typeConverter=TypeConverters.toString)

    def get_state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def _with_state(self, value: dict):
        return self._set(state=json.dumps(value, sort_keys=True))


class FittedModel(Model, HasInputCols, HasState, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose transform is driven only by its JSON state and input columns."""

    def fitted_params(self) -> list[tuple[str, str, str, float]]:
        """(stage, column, key, value) rows describing the fitted state."""
        return []


class ColumnsEstimator(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """An estimator over a list of input columns that yields a ``FittedModel``."""

    model_class: type[FittedModel] = FittedModel

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _present(self, dataset) -> list[str]:
        """Selected columns that exist in the table; others are skipped silently."""
        return [c for c in self.getInputCols() if c in dataset.columns]

    def _make(self, cols: list[str], state: dict) -> FittedModel:
        model = self.model_class()
        model._set(inputCols=cols)
        model._with_state(state)
        return model


class StatelessTransformer(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
