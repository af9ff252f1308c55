"""Chaining named steps into one fitted pipeline.

``fit_pipeline(df, steps)`` takes steps as ``(name, params)`` pairs, builds the
matching estimators and fits them in order on the rows given (the training
rows), each step seeing the previous step's output.  The result is a
``PipelineModel`` plus the stage-by-stage feature columns, so it can be saved
as a bundle, replayed on new rows, or cut after any stage to preview it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame

from pipewright.operators import encode, impute, scale
from pipewright.operators.features import ArrayAssemblerModel, FeatureVectorModel, OneHotArray, VectorStandardizer
from pipewright.operators.linear import LeastSquares
from pipewright.operators.text import TfidfVectorizer


def _assemble(params: dict):
    class _Fit:
        def fit(self, df: DataFrame):
            m = ArrayAssemblerModel()
            m._set(inputCols=list(params["cols"]))
            m._with_state({"numeric": list(params["cols"]), "array": None,
                           "output": params.get("output", "features"), "names": list(params["cols"]),
                           "mean": None, "scale": None})
            return m
    return _Fit()


def _join(params: dict) -> FeatureVectorModel:
    model = FeatureVectorModel()
    model._set(inputCols=list(params["cols"]))
    model._with_state({"arrays": list(params.get("arrays", [])), "output": params["output"]})
    return model


STEPS: dict[str, Callable[[dict], object]] = {
    "impute_mean": lambda p: impute.MeanImputer(p["cols"]),
    "impute_median": lambda p: impute.MedianImputer(p["cols"]),
    "impute_mode": lambda p: impute.ModeImputer(p["cols"]),
    "encode_onehot": lambda p: encode.OneHotEncoder(p["cols"]),
    "encode_label": lambda p: encode.LabelEncoder(p["cols"]),
    "encode_ordinal": lambda p: encode.OrdinalEncoder(p["cols"]),
    "encode_target": lambda p: encode.TargetMeanEncoder(p["cols"], target=p["target"]),
    "scale_standard": lambda p: scale.StandardScaler(p["cols"]),
    "scale_minmax": lambda p: scale.MinMaxScaler(p["cols"], tuple(p.get("feature_range", (0.0, 1.0)))),
    "scale_robust": lambda p: scale.RobustScaler(p["cols"], approx=p.get("approx", False)),
    "scale_maxabs": lambda p: scale.MaxAbsScaler(p["cols"]),
    "normalize_rows": lambda p: scale.RowNormalizer(p["cols"], p.get("norm", "l2")),
    "assemble": _assemble,
    "vectorize_tfidf": lambda p: TfidfVectorizer(p["col"], p.get("k", 100), p["output"]),
    "encode_onehot_array": lambda p: OneHotArray(p["cols"], p["output"]),
    "assemble_arrays": _join,
    "scale_vector": lambda p: VectorStandardizer(p["col"], p["output"]),
    "pca": lambda p: PCA(k=p["k"], inputCol=p["col"], outputCol=p.get("output", "features")),
    "logistic_regression": lambda p: LogisticRegression(labelCol=p["target"], featuresCol=p.get("col", "features"), regParam=0.0, tol=1e-9,
                                                        maxIter=200, family="binomial"),
    "linear_regression": lambda p: LeastSquares(len(p["cols"]), "ols", labelCol=p["target"]),
    "ridge": lambda p: LeastSquares(len(p["cols"]), "ridge", p.get("alpha", 1.0), labelCol=p["target"]),
    "lasso": lambda p: LeastSquares(len(p["cols"]), "lasso", p.get("alpha", 1.0), labelCol=p["target"]),
    "elastic_net": lambda p: LeastSquares(len(p["cols"]), "elastic_net", p.get("alpha", 1.0),
                                          p.get("l1_ratio", 0.5), labelCol=p["target"]),
}


def fit_pipeline(df: DataFrame, steps: list[tuple[str, dict]]) -> PipelineModel:
    """Fit the named steps in order on ``df``; unknown step names are an error."""
    unknown = [name for name, _ in steps if name not in STEPS]
    if unknown:
        raise ValueError(f"unknown steps {unknown}; known steps are {sorted(STEPS)}")
    stages = []
    cur = df
    for name, params in steps:
        est = STEPS[name](params)
        model = est.fit(cur) if hasattr(est, "fit") else est
        cur = model.transform(cur)
        stages.append(model)
    return PipelineModel(stages)


def stage_output(model: PipelineModel, df: DataFrame, stage: int) -> DataFrame:
    """``df`` as it stands after the first ``stage`` stages (1-based) of a fitted pipeline."""
    if not 1 <= stage <= len(model.stages):
        raise ValueError(f"stage must be within 1..{len(model.stages)}")
    return PipelineModel(model.stages[:stage]).transform(df)
