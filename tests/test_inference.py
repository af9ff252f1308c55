import numpy as np


def _letter_encoder():
    # made-up encoder for the test: letter counts of a-d
    def encode(texts):
        return np.array([[t.count(c) for c in "abcd"] for t in texts], dtype=float)
    return encode


def _softmax_model():
    # made-up network for the test: softmax over the row sums of a 2 x 4 input
    def model(x):
        s = x.reshape(len(x), 2, 4).sum(axis=2)
        e = np.exp(s - s.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)
    return model


def test_embed_with_model(spark):
    from pipewright.operators.inference import embed_with_model
    df = spark.createDataFrame([(1, "abba"), (2, None), (3, "dd")], "k int, t string")
    got = {r.k: r.embedding for r in embed_with_model(df, "t", _letter_encoder, 4, batch_size=2).collect()}
    assert got == {1: [2.0, 2.0, 0.0, 0.0], 2: [0.0] * 4, 3: [0.0, 0.0, 0.0, 2.0]}


def test_score_network(spark):
    from pipewright.operators.inference import score_network
    rows = [(1, [1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0]), (2, [0.0] * 8)]
    df = spark.createDataFrame(rows, "k int, x array<float>")
    got = {r.k: r.probabilities for r in score_network(df, "x", [2, 4], _softmax_model, 2).collect()}
    assert got[2] == [0.5, 0.5] and got[1][0] > 0.98 and abs(sum(got[1]) - 1) < 1e-6  # float32 tensors


def test_word_encoder_matches_plain_means_locally_and_joined(spark, sf_dir, odd_dir):
    import re

    import pyarrow.parquet as pq
    from pipewright.jobs import pretrained
    from pipewright.operators.inference import embed_words
    for data_dir in (sf_dir, odd_dir):
        vectors = {r["token"]: r["vector"] for r in pq.read_table(f"{data_dir}/encoder_tokens.parquet").to_pylist()}
        texts = pq.read_table(f"{data_dir}/listings.parquet")["description"].to_pylist()
        plain = []
        for text in texts:
            known = [vectors[w] for w in re.findall(r"\w+", (text or "").lower()) if w in vectors]
            plain.append(np.mean(known, axis=0) if known else np.zeros(32))
        got = [r["embedding"] for r in pretrained.embed_with_model(spark, data_dir).collect()]
        order = lambda rows: sorted(np.round(rows, 6).tolist())
        assert np.allclose(order(got), order(plain), atol=2e-6)
    encoder = spark.createDataFrame([("aa", [1.0, 0.0]), ("aa", [1.0, 0.0]), ("b", [0.0, 3.0])], "token string, vector array<float>")
    df = spark.createDataFrame([(1, "AA, b b zz"), (2, None), (3, "zz"), (4, "b")], "k int, t string")
    for most in (1, 10):
        rows = {r.k: r.embedding for r in embed_words(df, "t", encoder, 2, most_local=most).collect()}
        assert np.allclose([rows[k] for k in (1, 2, 3, 4)], [[1 / 3, 2], [0, 0], [0, 0], [0, 3]])


def test_network_scores_match_a_plain_loop(spark, sf_dir, odd_dir):
    import pyarrow.parquet as pq
    from pipewright.jobs import pretrained
    for data_dir in (sf_dir, odd_dir):
        net = {}
        for r in pq.read_table(f"{data_dir}/network_weights.parquet").to_pylist():
            net.setdefault(r["layer"], {})[r["from_unit"], r["to_unit"]] = r["weight"]
        weeks = {}
        for r in pq.read_table(f"{data_dir}/listing_activity.parquet").to_pylist():
            weeks.setdefault(r["listing_id"], {})[r["week"]] = [r[c] or 0 for c in ("views", "saves", "enquiries")]
        got = {r["listing_id"]: r for r in pretrained.score_network(spark, data_dir).collect()}
        assert got.keys() == weeks.keys()
        for listing in list(weeks)[:40]:
            state = [0.0] * 16
            for week in sorted(weeks[listing]):
                x = weeks[listing][week]
                state = [np.tanh(sum(x[i] * net["input"][i, j] for i in range(3)) + sum(state[i] * net["state"][i, j] for i in range(16))
                                 + net["bias"][0, j]) for j in range(16)]
            scores = np.exp([sum(state[i] * net["output"][i, c] for i in range(16)) + net["output_bias"][0, c] for c in range(3)])
            assert np.allclose(got[listing]["probabilities"], scores / scores.sum())
            assert got[listing]["prediction"] == scores.argmax() and got[listing]["n_weeks"] == len(weeks[listing])


def test_incomplete_network_is_refused(spark, sf_dir):
    import pytest
    from pipewright.operators.inference import read_network
    weights = spark.read.parquet(f"{sf_dir}/network_weights.parquet")
    with pytest.raises(ValueError, match="lacks weights"):
        read_network(weights.where("NOT (layer = 'state' AND from_unit = 3 AND to_unit = 4)"))
    with pytest.raises(ValueError, match="layers"):
        read_network(weights.where("layer <> 'bias'"))
