import pytest

from pipewright.plans.pipeline import fit_pipeline, stage_output


def test_named_steps_chain_and_cut(spark, tmp_path):
    rows = [(1.0, "a", 10.0), (None, "b", 12.0), (3.0, "a", 20.0), (4.0, None, 25.0), (5.0, "b", 29.0)]
    df = spark.createDataFrame(rows, "x double, c string, y double")
    steps = [("impute_mean", {"cols": ["x"]}), ("encode_label", {"cols": ["c"]}),
             ("scale_standard", {"cols": ["x"]}), ("assemble", {"cols": ["x", "c"]}),
             ("linear_regression", {"cols": ["x", "c"], "target": "y"})]
    model = fit_pipeline(df, steps)
    after_fill = stage_output(model, df, 1).select("x").collect()
    assert [r.x for r in after_fill][1] == pytest.approx(3.25)
    pred = model.transform(df).select("prediction").collect()
    assert len(pred) == 5
    path = str(tmp_path / "p")
    model.write().save(path)
    from pyspark.ml import PipelineModel
    again = PipelineModel.load(path).transform(df).select("prediction").collect()
    assert again == pred
    with pytest.raises(ValueError, match="unknown steps"):
        fit_pipeline(df, [("nope", {})])
    with pytest.raises(ValueError):
        stage_output(model, df, 9)
