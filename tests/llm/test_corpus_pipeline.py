import pytest

from corpus_pipeline import STAGES, run


@pytest.fixture(scope="module")
def stages(spark, sf_dir, tmp_path_factory):
    """The documents after each stage."""
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), {}
    out["documents"] = docs
    for name, stage in STAGES:
        path = str(tmp_path_factory.mktemp("stages") / name)
        stage(spark, docs, sf_dir).write.parquet(path)
        out[name] = docs = spark.read.parquet(path)
    return out


def test_every_stage_acts_and_keeps_the_columns(stages):
    *filters, last = list(stages.values())
    assert all(d.columns == filters[0].columns for d in filters)
    counts = [d.count() for d in filters]
    assert counts[0] >= counts[1] > counts[2] > counts[3] == counts[4] > 0.6 * counts[0]
    assert stages["benchmark"].exceptAll(stages["secrets"]).count() > 0
    assert stages["secrets"].where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0
    assert last.select("doc_id").distinct().count() == stages["secrets"].select("doc_id").distinct().count()


def test_whole_run(spark, data_root):
    assert run(spark, f"{data_root}/sf0.001").count() > 0
