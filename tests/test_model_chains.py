from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from pipewright.jobs import pipelines

COUNTS = ["area", "bedrooms", "bathrooms", "stories", "parking"]
CATEGORIES = ["airconditioning", "furnishingstatus"]


def plain_model(rows):
    """Filled and encoded least squares of minimum norm, solved directly."""
    means = {c: np.mean([r[c] for r in rows if r[c] is not None] or [0]) for c in COUNTS}
    seen = [(c, v) for c in CATEGORIES for v in {r[c] for r in rows}]
    features = lambda r: [means[c] if r[c] is None else r[c] for c in COUNTS] + [float(r[c] == v) for c, v in seen]
    X, y = np.array([features(r) for r in rows], float), np.array([r["price"] for r in rows], float)
    centred = X - X.mean(axis=0)
    w = np.linalg.pinv(centred, rcond=1e-11) @ (y - y.mean())
    return lambda r: y.mean() + (np.array(features(r), float) - X.mean(axis=0)) @ w


def test_requests_get_the_model_of_their_dataset(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        table = lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        by_dataset, latest, models = {}, {}, {}
        for r in table("listings"):
            if r["price"] is not None:
                by_dataset.setdefault(r["dataset_id"], []).append(r)
        for g in table("saved_graphs"):
            if g["version"] >= latest.get(g["graph_id"], (0, 0))[0]:
                latest[g["graph_id"]] = g["version"], g["dataset_id"]
        got = {r["request_id"]: r for r in pipelines.score_requests_by_dataset(spark, data_dir).collect()}
        requests = {r["request_id"]: r for r in table("predict_requests")}
        assert got.keys() == requests.keys()
        for i, r in requests.items():
            dataset = latest.get(r["graph_id"], (None, None))[1]
            rows = by_dataset.get(dataset, [])
            assert (got[i]["graph_id"], got[i]["dataset_id"], got[i]["n_fit_rows"]) == (r["graph_id"], dataset, len(rows))
            if not rows:
                assert got[i]["prediction"] is None
                continue
            if dataset not in models:
                models[dataset] = plain_model(rows)
            wanted = models[dataset](r["inputs"] or dict.fromkeys(COUNTS + CATEGORIES))
            assert np.isclose(got[i]["prediction"], wanted, rtol=1e-6, atol=1), (dataset, len(rows))


def test_text_chain_predicts_every_test_row_from_training_rows_alone(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F
    listings = spark.read.parquet(f"{sf_dir}/listings.parquet")
    got = pipelines.train_text_chain(spark, sf_dir).collect()
    held = listings.where("sold_90d IS NOT NULL AND listed_at >= TIMESTAMP_NTZ '2026-01-01 00:00:00'")
    assert len(got) == held.count() and all(r["prediction"] == (r["probability"] > 0.5) for r in got)
    assert Counter(r["actual"] for r in got) == {r["sold_90d"]: r["count"] for r in held.groupBy("sold_90d").count().collect()}
    # With every other test row gone and one changed, the rest keep their predictions.
    test = F.expr("listed_at >= TIMESTAMP_NTZ '2026-01-01 00:00:00'")
    changed = listings.where(~test | (F.col("listing_id") % 2 == 0)).withColumn("price", F.when(test & (F.col("listing_id") % 4 == 0), 1).otherwise(F.col("price")))
    changed.write.parquet(f"{tmp_path}/listings.parquet")
    again = {(r["listing_id"], r["listed_at"], r["ingested_at"]): r["probability"] for r in pipelines.train_text_chain(spark, str(tmp_path)).collect()}
    kept = [r for r in got if r["listing_id"] % 4 == 2]
    assert len(kept) > 50
    assert np.allclose([r["probability"] for r in kept], [again[r["listing_id"], r["listed_at"], r["ingested_at"]] for r in kept], atol=1e-6)


def test_text_chain_terms_follow_the_tfidf_job(spark):
    from pipewright.operators.text import TfidfVectorizer, tfidf
    # Listing texts made up for the test.
    df = spark.createDataFrame([(1, "old house house"), (2, "old barn"), (3, None), (4, "x"), (5, "barn by the old lake")], "k int, description string")
    model = TfidfVectorizer("description", 4, "w").fit(df)
    weights, _ = tfidf(df, "description", ["k"], 4)
    wanted = {(r["k"], r["term"]): r["weight"] for r in weights.collect()}
    terms = model.get_state()["terms"]
    got = {(r["k"], t): w for r in model.transform(df).collect() for t, w in zip(terms, r["w"]) if w}
    assert got.keys() == wanted.keys() and all(np.isclose(got[k], wanted[k]) for k in got)
