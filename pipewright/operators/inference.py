"""Batch inference with models trained elsewhere.

Sentence encoders and networks are not trained here; the caller supplies a
factory that loads the model once per Python worker, and Spark feeds it
Arrow batches through ``predict_batch_udf``.  Rows are scored where they
live; nothing is collected.  Word encoders and recurrent networks can also
come as tables of vectors and weights.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewright.functions.columns import col
from pipewright.operators.text import word_means
from pipewright.session import ship_library


def embed_with_model(df: DataFrame, text_col: str, make_encoder: Callable, dim: int,
                     batch_size: int = 64, output: str = "embedding") -> DataFrame:
    """Sentence embeddings: ``make_encoder()`` returns a function from an array of texts
    to an (n, dim) array.  Null text is read as ''."""
    def load():
        encode = make_encoder()

        def predict(texts: np.ndarray) -> np.ndarray:
            return np.asarray(encode([str(t) for t in texts]), dtype=np.float64).reshape(len(texts), dim)
        return predict

    udf = predict_batch_udf(load, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)
    return df.withColumn(output, udf(F.coalesce(col(text_col), F.lit(""))))


def score_network(df: DataFrame, input_col: str, shape: list[int], make_model: Callable, classes: int,
                  batch_size: int = 64, output: str = "probabilities") -> DataFrame:
    """Class probabilities for flat ARRAY<FLOAT> rows reshaped to ``shape`` (a sequence or an
    image); ``make_model()`` returns a function from an (n, *shape) array to (n, classes)."""
    def load():
        model = make_model()

        def predict(x: np.ndarray) -> np.ndarray:
            return np.asarray(model(x), dtype=np.float64).reshape(len(x), classes)
        return predict

    udf = predict_batch_udf(load, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[shape])
    return df.withColumn(output, udf(F.col(input_col).cast("array<float>")))


def every_word(c: Column) -> Column:
    """Lower-cased runs of Unicode letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(r"[\p{L}\p{N}_]+"), 0)


def embed_words(df: DataFrame, text_col: str, encoder: DataFrame, size: int, most_local: int = 200_000) -> DataFrame:
    """``embedding``: the mean vector of the text's words that ``encoder`` (token, vector) knows.

    Every occurrence counts; unknown words are left out; a text without known
    words, null or empty, has zeros. Repeated encoder rows count once. An encoder of at most
    ``most_local`` tokens goes to the workers, so that texts stay where they are;
    a larger one is joined to the words of each distinct text.
    """
    known = encoder.groupBy("token").agg(F.min("vector").cast("array<double>").alias("vector"))
    return word_means(df, text_col, known, size, every_word, most_local)


LAYERS = ("input", "state", "bias", "output", "output_bias")


def read_network(weights: DataFrame) -> dict[str, np.ndarray]:
    """The layers of one recurrent network from rows (layer, from_unit, to_unit, weight).

    A network's size is set by its layers, not by the data. Repeated rows count
    once; a missing weight or an unknown layer is an error.
    """
    rows = weights.groupBy("layer", "from_unit", "to_unit").agg(F.min("weight").alias("weight")).collect()
    if {r["layer"] for r in rows} != set(LAYERS):
        raise ValueError(f"a network has the layers {LAYERS}, not {sorted({r['layer'] for r in rows})}")
    layers = {}
    for name in LAYERS:
        own = [r for r in rows if r["layer"] == name]
        layer = np.full([max(r[unit] for r in own) + 1 for unit in ("from_unit", "to_unit")], np.nan)
        for r in own:
            layer[r["from_unit"], r["to_unit"]] = r["weight"]
        if np.isnan(layer).any():
            raise ValueError(f"layer {name} lacks weights")
        layers[name] = layer
    return layers


def score_sequences(steps: DataFrame, key: str, order: str, inputs: list[str], network: dict[str, np.ndarray]) -> DataFrame:
    """``probabilities`` of the network's classes and the number of steps for each ``key``.

    The state is tanh of the weighted inputs, the last state and a bias; the classes
    follow from the last state by softmax. Steps come in the order of ``order``,
    and rows that repeat one count once, with the largest value of each input. A
    missing step leaves the state as it was; null inputs count as 0.
    """
    ship_library(steps.sparkSession)
    values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in inputs])
    single = steps.groupBy(key, order).agg(*[F.max(c).alias(c) for c in inputs])
    sequences = single.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), values.alias("x")))).alias("steps"))
    shared = steps.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("array<double>")
    def classify(flat: pd.Series, sizes: pd.Series) -> pd.Series:
        net, sizes = shared.value, sizes.to_numpy()
        by_size = np.argsort(-sizes, kind="stable")
        x = [np.reshape(flat.iloc[i], (-1, len(net["input"]))) for i in by_size]
        state = np.zeros((len(x), net["state"].shape[0]))
        for t in range(sizes.max(initial=0)):
            live = int((sizes > t).sum())  # the longest sequences come first
            state[:live] = np.tanh(np.array([v[t] for v in x[:live]]) @ net["input"] + state[:live] @ net["state"] + net["bias"])
        scores = state @ net["output"] + net["output_bias"]
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        out = np.empty_like(shares)
        out[by_size] = shares / shares.sum(axis=1, keepdims=True)
        return pd.Series(list(out))

    flat = F.flatten(F.transform("steps", lambda s: s["x"]))
    return sequences.select(key, F.size("steps").alias("n_steps"), classify(flat, F.size("steps")).alias("probabilities"))
