import pytest

from pipewright.jobs import pipelines as pj
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (pj.export_fitted_params, pj.EXPORTED_PARAMS_SQL),
    (pj.fit_step_chain, pj.STEP_CHAIN_SQL),
    (pj.stage_output, pj.STAGE_TWO_SQL),
])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_bundle_round_trip_and_stream(spark, odd_dir):
    rows = pj.save_load_bundle(spark, odd_dir).collect()
    assert rows and all(r.prediction_fitted == r.prediction_loaded for r in rows)
    out = pj.predict_request_stream(spark, odd_dir)
    ids = [r.request_id for r in out.collect()]
    distinct = spark.read.parquet(f"{odd_dir}/predict_requests.parquet").select("request_id").distinct().count()
    assert len(ids) == len(set(ids)) == distinct


def test_flagship_metrics_laws(spark, odd_dir):
    r = pj.train_price_regressor(spark, odd_dir).first()
    assert abs(r.rmse - r.mse ** 0.5) < 1e-6 * r.rmse and r.mae <= r.rmse and r.r2 <= r.explained_variance + 1e-12
    s = pj.train_sold_classifier(spark, odd_dir).first()
    assert s.tn + s.fp + s.fn + s.tp == s.n_test
    assert abs(s.accuracy - (s.tn + s.tp) / s.n_test) < 1e-12 and abs(s.recall - s.accuracy) < 1e-12
