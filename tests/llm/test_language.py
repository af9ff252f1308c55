import numpy as np
from pyspark.sql import functions as F

from pipewright.llm.language import UNDETERMINED, fit_language_model, predict_language
from tests.llm.rows import ODD_TEXTS, documents


def test_held_out_accuracy(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held = F.col("doc_id") % 3 == 1
    model = fit_language_model(rows.where(~held), max_documents=400)
    assert 0 < np.count_nonzero(model.weights) < 0.7 * model.weights.size
    got = predict_language(rows.where(held), model).collect()
    right = [r.lang == r.lang_pred for r in got]
    assert np.mean(right) > 0.97 and all(0 <= r.score <= 1 for r in got)
    assert abs(np.mean([r.score for r in got]) - np.mean(right)) < 0.1


def test_odd_rows(spark):
    rows = documents(spark, ODD_TEXTS).withColumnRenamed("source", "score")
    model = fit_language_model(rows)
    got = {r.doc_id: r for r in predict_language(rows, model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        letters = any(c.isalpha() for c in text or "")
        assert (got[i].lang_pred == UNDETERMINED) == (not letters), text
    empty = fit_language_model(rows.limit(0))
    assert {r.lang_pred for r in predict_language(rows, empty).collect()} == {UNDETERMINED}
    assert predict_language(rows.limit(0), model).collect() == []
