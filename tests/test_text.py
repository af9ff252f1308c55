import numpy as np
import pytest

from pipewright.jobs import text as tj
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (tj.vectorize_count, tj.TERM_COUNTS_SQL),
    (tj.vectorize_tfidf, tj.TFIDF_WEIGHTS_SQL),
])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_tokens_and_tfidf_example(spark):
    from pyspark.sql import functions as F
    from pipewright.operators import text
    # made-up text for the test: accents, underscores, digits and a one-letter word
    df = spark.createDataFrame([("Été a l'über_x 42 b",)], "t string")
    toks = df.select(text.word_tokens(F.col("t"))).first()[0]
    assert toks == ["été", "über_x", "42"]
    docs = spark.createDataFrame([(1, "aa bb"), (2, "aa")], "k int, t string")
    w, idf = text.tfidf(docs, "t", ["k"], 100)
    assert idf["aa"] == 1.0 and abs(idf["bb"] - 1.4054651081081644) < 1e-12
    got = {(r.k, r.term): r.weight for r in w.collect()}
    assert abs(got[(1, "aa")] - 0.5797) < 1e-4 and abs(got[(1, "bb")] - 0.8148) < 1e-4


def test_hash_embedding_laws(spark):
    from pipewright.operators import text
    df = spark.createDataFrame([(1, "b a a"), (2, "a b a"), (3, None), (4, "a")], "k int, t string")
    rows = {r.k: r.embedding for r in text.hash_embedding(df, "t", 8, 42).collect()}
    assert rows[1] == pytest.approx(rows[2]) and rows[3] == [0.0] * 8
    again = {r.k: r.embedding for r in text.hash_embedding(df, "t", 8, 42).collect()}
    assert again[4] == rows[4]


def test_word2vec_single_known_word(spark):
    from pipewright.operators import text
    df = spark.createDataFrame([(1, "aa bb cc"), (2, "bb"), (3, "")], "k int, t string")
    model = text.fit_word2vec(df, "t", 8, 2, 1, 42, partitions=1)
    vecs = {r.word: list(r.vector) for r in model.getVectors().collect()}
    rows = {r.k: r.embedding for r in text.word2vec_embedding(df, model, "t", 8).collect()}
    assert rows[2] == pytest.approx(vecs["bb"], rel=1e-5) and rows[3] == [0.0] * 8


def test_word2vec_embeds_texts_where_they_are(spark):
    from pipewright.operators import text
    df = spark.createDataFrame([(1, "aa bb zz"), (2, None), (3, "zz"), (4, "bb aa aa")], "k int, t string")
    model = text.fit_word2vec(df.where("k = 4"), "t", 8, 2, 1, 42, partitions=1)
    vecs = {r.word: np.array(r.vector) for r in model.getVectors().collect()}
    expected = [(vecs["aa"] + vecs["bb"]) / 2, np.zeros(8), np.zeros(8), (2 * vecs["aa"] + vecs["bb"]) / 3]
    for most in (1, 10):
        out = text.word2vec_embedding(df, model, "t", 8, most_local=most)
        assert np.allclose([r.embedding for r in out.orderBy("k").collect()], expected)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()


def test_hash_embedding_ignores_token_order(spark):
    from pipewright.operators import text
    rng = np.random.default_rng(8)
    tokens = [f"t{i % 17}" for i in range(60)]
    df = spark.createDataFrame([(" ".join(rng.permutation(tokens)),) for _ in range(12)], "t string")
    assert len({tuple(r.embedding) for r in text.hash_embedding(df, "t", 8, 42).collect()}) == 1
