"""Model jobs over listings: fit on the training rows, predict the test rows.

All learners share one feature preparation, fitted on the training rows
(listed before the cut-off): numeric columns with missing or non-finite
values filled by the training mean, and one 0/1 column per training value of
air conditioning and furnishing status (null its own value, unseen values
all zeros).  Classifiers predict ``sold_90d``; regressors predict ``price``
from the house counts.  Each job returns one row per test listing.
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.jobs.common import HOUSE_COUNTS, ROW_KEYS, is_train
from pipewright.operators import split
from pipewright.operators.bayes import GaussianNB, MultinomialNB
from pipewright.operators.boosting import BoostedTrees
from pipewright.operators.ensembles import AdaBoostClassifier
from pipewright.operators.features import fit_array_features
from pipewright.operators.forest import Forest
from pipewright.operators.kernel import EpsilonSVR, fit_svc
from pipewright.operators.linear import LeastSquares
from pipewright.operators.online import MixingClassifier
from pipewright.session import run_folder
from pipewright.sources.tables import listings, place_by_content

CLASSIFIER_NUMERIC = ["price", "area", "bedrooms", "bathrooms", "stories", "parking"]
REGRESSOR_NUMERIC = HOUSE_COUNTS
MODEL_CATEGORIES = ["airconditioning", "furnishingstatus"]
# MLlib grows trees to at most this depth; "unlimited" depth is capped here.
MAX_TREE_DEPTH = 30
# Deep trees: cache node ids between levels and give each level a larger
# memory budget so fewer passes over the data are needed per tree.
DEEP_TREE = {"maxBins": 64, "cacheNodeIds": True, "maxMemoryInMB": 1024}
SEED = 42


@dataclass
class ModelFrame:
    train: DataFrame
    test: DataFrame
    prep: PipelineModel
    names: list[str]
    task: str

    @property
    def d(self) -> int:
        return len(self.names)


def model_frame(spark: SparkSession, data_dir: str, task: str, numeric: list[str] | None = None,
                categories: list[str] | None = None, standardize: bool = False) -> ModelFrame:
    """Training and test rows with an assembled ``features`` vector and a DOUBLE ``label``."""
    target = "sold_90d" if task == "classification" else "price"
    numeric = numeric or (CLASSIFIER_NUMERIC if task == "classification" else REGRESSOR_NUMERIC)
    categories = MODEL_CATEGORIES if categories is None else categories
    rows = listings(spark, data_dir).where(F.col(target).isNotNull())
    train_raw, test_raw = rows.where(is_train()), rows.where(~is_train())
    prep, names = fit_array_features(train_raw, numeric, categories, standardize)

    def shape(df):
        return prep.transform(df).select(*ROW_KEYS, F.col(target).alias("actual"),
                                         F.col(target).cast("double").alias("label"), "features")
    return ModelFrame(shape(train_raw), shape(test_raw), prep, names, task)


def _classified(pred: DataFrame, probability: bool = False) -> DataFrame:
    cols = [*ROW_KEYS, "actual", F.col("prediction").cast("int").alias("prediction")]
    if probability:
        cols.append(vector_to_array(F.col("probability"))[1].alias("probability"))
    return pred.select(*cols)


def _regressed(pred: DataFrame) -> DataFrame:
    return pred.select(*ROW_KEYS, "actual", F.col("prediction").cast("double").alias("prediction"))


def placed(train: DataFrame) -> DataFrame:
    """Training rows in the same partitions and order on any cluster, so that fits repeat."""
    return place_by_content(train, *ROW_KEYS, "label", vector_to_array(F.col("features")))


def _fit(frame: ModelFrame, estimator):
    train = placed(frame.train).cache()
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def _save(spark: SparkSession, job: str, frame: ModelFrame, model, extra: dict | None = None) -> str:
    folder = run_folder(spark, job)
    PipelineModel([*frame.prep.stages, model]).write().save(f"{folder}/pipeline")
    manifest = {"feature_order": frame.names, "task": frame.task, **(extra or {})}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").write.text(f"{folder}/manifest")
    return folder


# ---- classifiers -------------------------------------------------------------

def logistic_regression(spark: SparkSession, data_dir: str, penalty: str | None = None,
                        C: float = 1.0) -> DataFrame:
    """Binary logistic regression, unpenalised unless a penalty is named (then C applies)."""
    f = model_frame(spark, data_dir, "classification")
    if penalty is None:
        est = LogisticRegression(maxIter=100, regParam=0.0, tol=1e-6, family="binomial")
    else:
        n = f.train.count()
        mix = {"l2": 0.0, "l1": 1.0, "elasticnet": 0.5}[penalty]
        est = LogisticRegression(maxIter=100, regParam=1.0 / (C * n), elasticNetParam=mix,
                                 standardization=False, family="binomial")
    model = _fit(f, est)
    _save(spark, "logistic_regression", f, model)
    return _classified(model.transform(f.test), probability=True)


# Split criteria by name; entropy and log-loss are the same measure.
CRITERIA = {"gini": "gini", "entropy": "entropy", "log_loss": "entropy"}


def decision_tree_classifier(spark: SparkSession, data_dir: str, criterion: str = "gini") -> DataFrame:
    """One tree grown until leaves are pure (depth capped at 30), split by gini, entropy or log_loss."""
    if criterion not in CRITERIA:
        raise ValueError(f"unknown criterion {criterion}; known are {sorted(CRITERIA)}")
    f = model_frame(spark, data_dir, "classification")
    model = _fit(f, DecisionTreeClassifier(maxDepth=MAX_TREE_DEPTH, minInstancesPerNode=1,
                                           impurity=CRITERIA[criterion], seed=SEED, **DEEP_TREE))
    return _classified(model.transform(f.test))


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bootstrapped trees, square root of the features tried per split."""
    f = model_frame(spark, data_dir, "classification")
    return _classified(Forest(f.task, 100, "sqrt", seed=SEED).fit(f.train).transform(f.test), probability=True)


def bagging_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bootstrapped trees with every feature tried at each split."""
    f = model_frame(spark, data_dir, "classification")
    return _classified(Forest(f.task, 10, seed=SEED).fit(f.train).transform(f.test))


def extra_trees_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees on all rows (no bootstrap) with random feature subsets per split."""
    f = model_frame(spark, data_dir, "classification")
    return _classified(Forest(f.task, 100, "sqrt", bootstrap=False, seed=SEED).fit(f.train).transform(f.test))


def _gbt_classifier(spark, data_dir, depth, rate, min_leaf=1):
    f = model_frame(spark, data_dir, "classification")
    model = BoostedTrees("log", 100, depth, rate, min_leaf=min_leaf).fit(f.train)
    return _classified(model.transform(f.test), probability=True)


def gradient_boosting_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosted trees of depth 3 on the log-loss gradient, rate 0.1."""
    return _gbt_classifier(spark, data_dir, 3, 0.1)


def boosted_trees_deep_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, deeper preset: depth 6, rate 0.3."""
    return _gbt_classifier(spark, data_dir, 6, 0.3)


def boosted_trees_wide_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, wide-bin preset: depth 5, 255 bins, 20 rows per leaf, rate 0.1."""
    return _gbt_classifier(spark, data_dir, 5, 0.1, min_leaf=20)


def adaboost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAMME boosting of 50 decision stumps."""
    f = model_frame(spark, data_dir, "classification")
    model = _fit(f, AdaBoostClassifier(n_estimators=50, learning_rate=1.0, seed=SEED))
    return _classified(model.transform(f.test))


def svc_classifier(spark: SparkSession, data_dir: str, kernel: str = "rbf") -> DataFrame:
    """Soft-margin SVC (C = 1) through 500 features that approximate the kernel: 'rbf', 'linear', 'poly' or 'sigmoid'."""
    f = model_frame(spark, data_dir, "classification")
    train = placed(f.train).cache()
    try:
        model = fit_svc(train, "features", "label", f.d, C=1.0, dim=500, seed=SEED, kernel=kernel)
    finally:
        train.unpersist()
    return _classified(model.transform(f.test))


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes with var_smoothing 1e-9."""
    f = model_frame(spark, data_dir, "classification")
    model = _fit(f, GaussianNB(numFeatures=f.d))
    return _classified(model.transform(f.test))


MULTINOMIAL_NUMERIC = ["bedrooms", "bathrooms", "stories", "parking"]


def multinomial_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (alpha 1) on count features."""
    f = model_frame(spark, data_dir, "classification", numeric=MULTINOMIAL_NUMERIC)
    model = _fit(f, MultinomialNB(numFeatures=f.d, smoothing=1.0))
    return _classified(model.transform(f.test))


def sgd_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier: mean hinge + alpha/2 ||w||^2, alpha 1e-4."""
    f = model_frame(spark, data_dir, "classification")
    model = _fit(f, LinearSVC(regParam=1e-4, maxIter=200, tol=1e-9, fitIntercept=True,
                              standardization=False))
    return _classified(model.transform(f.test))


def perceptron_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron trained by data-parallel epochs with averaged partition weights."""
    f = model_frame(spark, data_dir, "classification")
    model = _fit(f, MixingClassifier("perceptron", max_epochs=1000))
    return _classified(model.transform(f.test))


def passive_aggressive_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """PA-I classifier (C = 1) trained by data-parallel epochs."""
    f = model_frame(spark, data_dir, "classification")
    model = _fit(f, MixingClassifier("pa1", C=1.0, max_epochs=1000))
    return _classified(model.transform(f.test))


def dense_nn_classifier(spark: SparkSession, data_dir: str, units: int = 128, epochs: int = 10) -> DataFrame:
    """Feed-forward network with hidden layers of 128 and 64 units, 10 epochs, 20% validation.

    Inputs are standardised with training statistics so the sigmoid units do
    not saturate on raw prices.
    """
    f = model_frame(spark, data_dir, "classification", standardize=True)
    train_all = f.train
    tagged, _ = split.holdout_split(train_all.select(*ROW_KEYS, "actual", "label", "features"), 0.2, SEED,
                                    split_col="_part")
    tagged = placed(tagged).cache()
    try:
        fit_rows = tagged.where(F.col("_part") == "train")
        val_rows = tagged.where(F.col("_part") == "test")
        k = max(2, int(train_all.agg(F.max("label")).collect()[0][0]) + 1)
        mlp = MultilayerPerceptronClassifier(layers=[f.d, units, units // 2, k], maxIter=epochs,
                                             blockSize=32, seed=SEED).fit(fit_rows)
        ev = MulticlassClassificationEvaluator(metricName="accuracy")
        train_acc = ev.evaluate(mlp.transform(fit_rows))
        val_acc = ev.evaluate(mlp.transform(val_rows))
        summary = mlp.summary() if callable(mlp.summary) else mlp.summary
        history = list(summary.objectiveHistory) if mlp.hasSummary else []
        loss = float(history[-1]) if history else None
    finally:
        tagged.unpersist()
    out = _classified(mlp.transform(f.test))
    return out.withColumns({"train_accuracy": F.lit(train_acc), "val_accuracy": F.lit(val_acc),
                            "loss": F.lit(loss).cast("double"), "epochs": F.lit(epochs)})


# ---- regressors --------------------------------------------------------------

def _least_squares(spark, data_dir, method, alpha=1.0, l1_ratio=0.5, save_job=None):
    f = model_frame(spark, data_dir, "regression")
    model = _fit(f, LeastSquares(numFeatures=f.d, method=method, alpha=alpha, l1_ratio=l1_ratio))
    if save_job:
        folder = _save(spark, save_job, f, model)
        coef = [(n, float(w)) for n, w in zip(f.names, model.coefficients())]
        spark.createDataFrame(coef + [("(intercept)", model.intercept())], "feature string, coefficient double") \
            .write.parquet(f"{folder}/coefficients")
    return f, model


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares with intercept; minimum-norm under collinearity."""
    f, model = _least_squares(spark, data_dir, "ols", save_job="linear_regression")
    return _regressed(model.transform(f.test))


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression, alpha 1, raw features, unpenalised intercept."""
    f, model = _least_squares(spark, data_dir, "ridge", alpha=1.0)
    return _regressed(model.transform(f.test))


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso, alpha 1: RSS/(2n) + alpha * |w|_1."""
    f, model = _least_squares(spark, data_dir, "lasso", alpha=1.0)
    return _regressed(model.transform(f.test))


def elastic_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net, alpha 1, l1_ratio 0.5."""
    f, model = _least_squares(spark, data_dir, "elastic_net", alpha=1.0, l1_ratio=0.5)
    return _regressed(model.transform(f.test))


def importance_table(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """Features ranked by importance: a tree model's normalised impurity decrease, otherwise
    the absolute coefficient (the first class's row for a multiclass linear model)."""
    if hasattr(model, "featureImportances"):
        values = list(model.featureImportances.toArray())
    elif hasattr(model, "coefficientMatrix"):
        values = [abs(v) for v in model.coefficientMatrix.toArray()[0]]
    else:
        values = [abs(v) for v in model.coefficients()]
    imp = sorted(zip(names, values), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(imp)],
                                 "feature string, importance double, rank int")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-squares price model's features ranked by absolute coefficient."""
    f, model = _least_squares(spark, data_dir, "ols")
    return importance_table(spark, model, f.names)


def decision_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """One variance-reduction tree (depth capped at 30)."""
    f = model_frame(spark, data_dir, "regression")
    model = _fit(f, DecisionTreeRegressor(maxDepth=MAX_TREE_DEPTH, minInstancesPerNode=1, seed=SEED,
                                          **DEEP_TREE))
    return _regressed(model.transform(f.test))


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bootstrapped trees with every feature tried per split; mean of the trees."""
    f = model_frame(spark, data_dir, "regression")
    return _regressed(Forest(f.task, 100, seed=SEED).fit(f.train).transform(f.test))


def extra_trees_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees on all rows without bootstrap, a third of the features per split."""
    f = model_frame(spark, data_dir, "regression")
    return _regressed(Forest(f.task, 100, "onethird", bootstrap=False, seed=SEED).fit(f.train).transform(f.test))


def _gbt_regressor(spark, data_dir, depth, rate, min_leaf=1):
    f = model_frame(spark, data_dir, "regression")
    return _regressed(BoostedTrees("squared", 100, depth, rate, min_leaf=min_leaf).fit(f.train).transform(f.test))


def gradient_boosting_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees of depth 3 fitted to residuals, rate 0.1, from the training mean."""
    return _gbt_regressor(spark, data_dir, 3, 0.1)


def boosted_trees_deep_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees, deeper preset: depth 6, rate 0.3."""
    return _gbt_regressor(spark, data_dir, 6, 0.3)


def boosted_trees_wide_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees, wide-bin preset: depth 5, 255 bins, 20 rows per leaf."""
    return _gbt_regressor(spark, data_dir, 5, 0.1, min_leaf=20)


def svr_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epsilon-insensitive SVR (C 1, epsilon 0.1) over 500 random Fourier features."""
    f = model_frame(spark, data_dir, "regression")
    model = _fit(f, EpsilonSVR(numFeatures=f.d, C=1.0, epsilon=0.1, dim=500, seed=SEED))
    return _regressed(model.transform(f.test))


# ---- tuning ------------------------------------------------------------------

DEFAULT_FOREST_GRID = [(n, d) for n in (10, 50) for d in (3, 5, None)]


def _tune(spark: SparkSession, data_dir: str, candidates: list[tuple[int, int | None]], job: str) -> DataFrame:
    f = model_frame(spark, data_dir, "classification")
    folded = split.assign_folds(f.train, 5, stratify="label", seed=SEED).select("features", "label", "fold").cache()
    hits = F.avg((F.col("prediction") == F.col("label")).cast("double"))

    def forest(trees: int, depth: int | None) -> Forest:
        return Forest(f.task, trees, "sqrt", depth=depth, seed=SEED)

    def accuracies(task: tuple[int | None, int]) -> dict[tuple[int, int | None], float | None]:
        """A larger forest begins with the trees of a smaller one, so one fit serves all sizes of a depth."""
        depth, fold = task
        sizes = [n for n, other in candidates if other == depth]
        model = forest(max(sizes), depth).fit(folded.where(F.col("fold") != fold))
        held = folded.where(F.col("fold") == fold)
        return {(n, depth): model.transform(held, n).agg(hits).first()[0] for n in sizes}

    try:
        folds = [r["fold"] for r in folded.select("fold").distinct().collect()]
        with ThreadPoolExecutor(4) as pool:
            found = list(pool.map(inheritable_thread_target(spark)(accuracies), [(d, k) for d in {d for _, d in candidates} for k in folds]))
    finally:
        folded.unpersist()
    scores = [math.fsum(r[c] for r in found if c in r) / len(folds) for c in candidates]
    order = sorted(range(len(candidates)), key=lambda i: (-scores[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    best = order[0]
    n, d = candidates[best]
    model = forest(n, d).fit(f.train)
    test_acc = model.transform(f.test).agg(hits).first()[0]
    folder = run_folder(spark, job)
    model.save(f"{folder}/best_model")
    spark.createDataFrame([(json.dumps({"n_estimators": n, "max_depth": d, "score": scores[best]}),)],
                          "best_params string").write.text(f"{folder}/best_params")
    rows = [(n, d, scores[i], rank[i], test_acc if i == best else None)
            for i, (n, d) in enumerate(candidates)]
    return spark.createDataFrame(rows, "n_estimators int, max_depth int, mean_cv_accuracy double, "
                                       "rank int, test_accuracy double")


def parse_grid(grid) -> list[tuple[int, int | None]]:
    """A grid as a dict or JSON text of n_estimators and max_depth lists; junk is an error."""
    if isinstance(grid, str):
        try:
            grid = json.loads(grid)
        except json.JSONDecodeError as e:
            raise ValueError(f"malformed parameter grid: {e}") from None
    if not isinstance(grid, dict) or set(grid) - {"n_estimators", "max_depth"}:
        raise ValueError("the grid must map n_estimators and/or max_depth to lists")
    ns = grid.get("n_estimators", [100])
    ds = grid.get("max_depth", [None])
    if not isinstance(ns, list) or not isinstance(ds, list):
        raise ValueError("grid values must be lists")
    return [(int(n), None if d is None else int(d)) for n in ns for d in ds]


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest over the default grid with 5 stratified folds; the best is refit and tested."""
    return _tune(spark, data_dir, DEFAULT_FOREST_GRID, "grid_search")


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five distinct candidates drawn from the default grid with seed 42, then as grid_search."""
    picks = random.Random(SEED).sample(range(len(DEFAULT_FOREST_GRID)), 5)
    return _tune(spark, data_dir, [DEFAULT_FOREST_GRID[i] for i in sorted(picks)], "random_search")


def _nb_features_sql(numeric: list[str]) -> str:
    """Long-format (rid, c, f, x) features of training and test rows, as the models see them."""
    cut = "TIMESTAMP '2026-01-01 00:00:00'"
    means = ", ".join(f"avg({c}::DOUBLE) AS m_{c}" for c in numeric)

    def long(table: str) -> str:
        parts = [f"SELECT rid, sold_90d AS c, '{c}' AS f, coalesce({c}::DOUBLE, m_{c}) AS x FROM {table}, means"
                 for c in numeric]
        for col_, cat in (("airconditioning", "ac"), ("furnishingstatus", "fs")):
            parts.append(f"SELECT rid, sold_90d, '{col_}_' || {cat}.v, "
                         f"CASE WHEN coalesce({col_}, 'nan') = {cat}.v THEN 1.0 ELSE 0.0 END FROM {table}, {cat}")
        return " UNION ALL ".join(parts)

    return f"""
base AS (SELECT *, row_number() OVER () AS rid FROM listings WHERE sold_90d IS NOT NULL),
tr AS (SELECT * FROM base WHERE listed_at < {cut}),
te AS (SELECT * FROM base WHERE listed_at >= {cut}),
means AS (SELECT {means} FROM tr),
ac AS (SELECT DISTINCT coalesce(airconditioning, 'nan') AS v FROM tr),
fs AS (SELECT DISTINCT coalesce(furnishingstatus, 'nan') AS v FROM tr),
long_tr AS ({long('tr')}),
long_te AS ({long('te')}),
cls AS (SELECT sold_90d AS c, ln(count(*)::DOUBLE / (SELECT count(*) FROM tr)) AS lp FROM tr GROUP BY 1)"""


_NB_PICK = """
SELECT te.listing_id, te.listed_at, te.ingested_at, te.sold_90d AS actual, CAST(j.c AS INTEGER) AS prediction
FROM (SELECT rid, c, row_number() OVER (PARTITION BY rid ORDER BY score DESC, c) AS r FROM jll) j
JOIN te USING (rid) WHERE j.r = 1
"""

GAUSSIAN_NB_SQL = "WITH " + _nb_features_sql(CLASSIFIER_NUMERIC) + """,
stats AS (SELECT c, f, avg(x) AS mu, var_pop(x) AS v FROM long_tr GROUP BY c, f),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT f, var_pop(x) AS v FROM long_tr GROUP BY f)),
jll AS (SELECT t.rid, s.c, max(cls.lp) + sum(-0.5 * ln(2 * pi() * (s.v + eps.e))
                                            - (t.x - s.mu) * (t.x - s.mu) / (2 * (s.v + eps.e))) AS score
        FROM long_te t JOIN stats s ON s.f = t.f JOIN cls ON cls.c = s.c CROSS JOIN eps
        GROUP BY t.rid, s.c)
""" + _NB_PICK

MULTINOMIAL_NB_SQL = "WITH " + _nb_features_sql(MULTINOMIAL_NUMERIC) + """,
sums AS (SELECT c, f, sum(x) AS s FROM long_tr GROUP BY c, f),
tot AS (SELECT c, sum(s) AS t, count(*) AS nf FROM sums GROUP BY c),
lp AS (SELECT sums.c, f, ln((s + 1.0) / (t + nf)) AS lp FROM sums JOIN tot USING (c)),
jll AS (SELECT t.rid, lp.c, max(cls.lp) + sum(t.x * lp.lp) AS score
        FROM long_te t JOIN lp ON lp.f = t.f JOIN cls ON cls.c = lp.c GROUP BY t.rid, lp.c)
""" + _NB_PICK
