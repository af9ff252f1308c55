import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from pipewright.jobs import models


def _frame_arrays(frame):
    from pyspark.ml.functions import vector_to_array
    tr = frame.train.select(vector_to_array("features").alias("x"), "label").toPandas()
    te = frame.test.select(vector_to_array("features").alias("x"), "label").toPandas()
    return (np.stack(tr.x.to_numpy()), tr.label.to_numpy(float),
            np.stack(te.x.to_numpy()), te.label.to_numpy(float))


@pytest.fixture(scope="module")
def reg_frame(spark, odd_dir):
    return models.model_frame(spark, odd_dir, "regression")


def test_least_squares_match_numpy(spark, reg_frame):
    from pipewright.operators.linear import LeastSquares
    X, y, Xt, _ = _frame_arrays(reg_frame)
    mx, my = X.mean(0), y.mean()
    Xc, yc = X - mx, y - my
    ols = LeastSquares(numFeatures=X.shape[1], method="ols").fit(reg_frame.train)
    w = np.linalg.pinv(Xc) @ yc
    assert np.allclose(ols.coefficients(), w, rtol=1e-6, atol=1e-4 * np.abs(w).max())
    pred = np.array([r.prediction for r in ols.transform(reg_frame.test).collect()])
    assert np.allclose(pred, my + (Xt - mx) @ w, rtol=1e-8, atol=1e-3)
    ridge = LeastSquares(numFeatures=X.shape[1], method="ridge", alpha=1.0).fit(reg_frame.train)
    wr = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
    assert np.allclose(ridge.coefficients(), wr, rtol=1e-6, atol=1e-6 * np.abs(wr).max())


def test_lasso_optimality(spark, reg_frame):
    from pipewright.operators.linear import LeastSquares
    X, y, _, _ = _frame_arrays(reg_frame)
    n = len(y)
    model = LeastSquares(numFeatures=X.shape[1], method="lasso", alpha=1.0).fit(reg_frame.train)
    w = np.array(model.coefficients())
    Xc, yc = X - X.mean(0), y - y.mean()
    grad = Xc.T @ (Xc @ w - yc) / n
    active = np.abs(w) > 0
    # KKT conditions, to a tolerance relative to the scale of the unpenalised gradient
    tol = 1e-9 * np.abs(Xc.T @ yc / n).max()
    assert np.all(np.abs(grad[active] + np.sign(w[active])) <= tol)
    assert np.all(np.abs(grad[~active]) <= 1 + tol)


def test_naive_bayes_match_numpy(spark, odd_dir):
    from pipewright.operators.bayes import GaussianNB, MultinomialNB
    f = models.model_frame(spark, odd_dir, "classification")
    X, y, Xt, _ = _frame_arrays(f)
    got = np.array([r.prediction for r in GaussianNB(numFeatures=f.d).fit(f.train).transform(f.test).collect()])
    eps = 1e-9 * X.var(axis=0).max()
    scores = []
    for c in (0.0, 1.0):
        Xc = X[y == c]
        mu, var = Xc.mean(0), Xc.var(0) + eps
        scores.append(np.log(len(Xc) / len(X)) - 0.5 * np.log(2 * np.pi * var).sum()
                      - ((Xt - mu) ** 2 / (2 * var)).sum(1))
    want = np.where(scores[1] > scores[0], 1, 0)
    assert (got == want).mean() > 0.999
    fm = models.model_frame(spark, odd_dir, "classification", numeric=models.MULTINOMIAL_NUMERIC)
    X, y, Xt, _ = _frame_arrays(fm)
    got = np.array([r.prediction for r in MultinomialNB(numFeatures=fm.d).fit(fm.train).transform(fm.test).collect()])
    scores = []
    for c in (0.0, 1.0):
        fc = X[y == c].sum(0) + 1.0
        scores.append(np.log((y == c).mean()) + Xt @ np.log(fc / fc.sum()))
    assert (got == np.where(scores[1] > scores[0], 1, 0)).mean() > 0.999


def _planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3))
    y = (X @ np.array([2.0, -1.0, 0.5]) + 0.3 > 0).astype(float)
    rows = [(float(a), [float(v) for v in x]) for a, x in zip(y, X)]
    df = spark.createDataFrame(rows, "label double, x array<double>").withColumn("features", array_to_vector("x"))
    return df, X, y


def test_model_jobs_shapes_and_repeatability(spark, odd_dir):
    a = models.gaussian_nb(spark, odd_dir)
    rows = a.collect()
    n_test = (spark.read.parquet(f"{odd_dir}/listings.parquet")
              .where("sold_90d IS NOT NULL AND listed_at >= TIMESTAMP '2026-01-01 00:00:00'").count())
    assert len(rows) == n_test and a.columns == ["listing_id", "listed_at", "ingested_at", "actual", "prediction"]
    assert sorted(rows) == sorted(models.gaussian_nb(spark, odd_dir).collect())
    grid = models.parse_grid('{"n_estimators": [10], "max_depth": [3, null]}')
    assert grid == [(10, 3), (10, None)]
    with pytest.raises(ValueError):
        models.parse_grid("{not json")


def test_importance_of_tree_models(spark, odd_dir):
    from pyspark.ml.regression import DecisionTreeRegressor
    f = models.model_frame(spark, odd_dir, "regression")
    tree = DecisionTreeRegressor(maxDepth=3).fit(f.train)
    rows = models.importance_table(spark, tree, f.names).collect()
    assert len(rows) == f.d and abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert [r.rank for r in rows] == list(range(1, f.d + 1))


@pytest.mark.parametrize("job, sql", [
    (models.gaussian_nb, models.GAUSSIAN_NB_SQL),
    (models.multinomial_nb, models.MULTINOMIAL_NB_SQL),
])
def test_naive_bayes_match_reference_sql(spark, sf_dir, odd_dir, job, sql):
    from tests.conftest import assert_same_rows
    for d in (sf_dir, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_forest_does_not_depend_on_input_partitions(spark, odd_dir):
    from pyspark.ml.classification import RandomForestClassifier
    f = models.model_frame(spark, odd_dir, "classification")
    trees = [RandomForestClassifier(numTrees=5, maxDepth=8, seed=1).fit(models.placed(f.train.repartition(n))).toDebugString.split("\n", 1)[1]
             for n in (3, 7)]
    assert trees[0] == trees[1]


def test_tree_criteria(spark, data_root):
    smallest = f"{data_root}/sf0.001"
    predicted = {c: sorted(tuple(r) for r in models.decision_tree_classifier(spark, smallest, c).collect()) for c in ("gini", "entropy", "log_loss")}
    assert predicted["entropy"] == predicted["log_loss"] and len(predicted["gini"]) == len(predicted["entropy"])
    with pytest.raises(ValueError, match="unknown criterion"):
        models.decision_tree_classifier(spark, smallest, "junk")
