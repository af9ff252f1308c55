import pytest

from pipewright.jobs import transforms as tr
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (tr.impute_mean, tr.MEAN_FILLED_SQL),
    (tr.impute_median, tr.MEDIAN_FILLED_SQL),
    (tr.impute_mode, tr.MODE_FILLED_SQL),
    (tr.encode_label, tr.LABEL_CODES_SQL),
    (tr.encode_ordinal, tr.ORDINAL_CODES_SQL),
    (tr.encode_onehot, tr.ONEHOT_HOT_COLUMNS_SQL),
    (tr.encode_target_mean, tr.TARGET_MEANS_SQL),
    (tr.encode_target_labels, tr.TARGET_LABELS_SQL),
    (tr.scale_standard, tr.STANDARD_SCALED_SQL),
    (tr.scale_minmax, tr.MINMAX_SCALED_SQL),
    (tr.scale_robust, tr.ROBUST_SCALED_SQL),
    (tr.scale_maxabs, tr.MAXABS_SCALED_SQL),
    (tr.normalize_rows, tr.L2_NORMALIZED_SQL),
])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_small_edge_cases(spark):
    from pipewright.operators import encode, impute, scale
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),)], "x double")
    assert impute.MeanImputer(["x"]).fit(df).get_state()["fill"]["x"] == 1.5
    assert impute.ModeImputer(["x"]).fit(df).get_state()["mode"]["x"] == 1.0
    train = spark.createDataFrame([("b",), ("a",), ("b",)], "c string")
    test = spark.createDataFrame([("c",)], "c string")
    oh = encode.OneHotEncoder(["c"]).fit(train)
    assert [r for r in oh.transform(test).collect()[0]] == [0.0, 0.0]
    assert encode.LabelEncoder(["c"]).fit(train).transform(test).collect()[0][0] == 0
    assert encode.OrdinalEncoder(["c"]).fit(train).transform(test).collect()[0][0] == -1.0
    tm = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 8.0)], "c string, y double")
    m = encode.TargetMeanEncoder(["c"], target="y").fit(tm)
    got = m.transform(spark.createDataFrame([("a",), ("b",), ("c",)], "c string")).collect()
    assert [r[0] for r in got] == [2.0, 8.0, 4.0]
    with pytest.raises(ValueError):
        encode.TargetMeanEncoder(["c"]).fit(tm)
    const = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    for est in (scale.StandardScaler(["x"]), scale.MinMaxScaler(["x"])):
        assert {r[0] for r in est.fit(const).transform(const).collect()} == {0.0}
    ten = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    st = scale.StandardScaler(["x"]).fit(ten).get_state()["cols"]["x"]
    assert abs(st["scale"] - 2.8722813232690143) < 1e-12
    rows = spark.createDataFrame([(3.0, 4.0), (0.0, 0.0)], "a double, b double")
    got = scale.RowNormalizer(["a", "b"]).transform(rows).collect()
    assert [tuple(r) for r in got] == [(0.6, 0.8), (0.0, 0.0)]


def test_fitted_models_round_trip(spark, tmp_path):
    from pipewright.operators import encode, scale
    df = spark.createDataFrame([("x", 1.0), ("y", 3.0), (None, 2.0)], "c string, v double")
    for est in (encode.OneHotEncoder(["c"]), scale.RobustScaler(["v"])):
        m = est.fit(df)
        path = str(tmp_path / type(m).__name__)
        m.write().save(path)
        loaded = type(m).load(path)
        assert loaded.transform(df).collect() == m.transform(df).collect()
