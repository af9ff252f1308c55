"""Text features: term counts, TF-IDF, hash embeddings and word vectors.

Tokens are maximal runs of two or more Unicode letters, digits or
underscores of the lower-cased text (null read as '').  The vocabulary is
the top-k terms by corpus count: one map-side-combined ``groupBy(term)`` and
a bounded top-k, so only k terms reach the driver.  Per-row counts come from
MLlib's ``CountVectorizerModel`` built on that vocabulary (JVM, linear per
row, no regrouping of rows), so repeated rows stay separate rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizerModel, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pipewright.functions.columns import col
from pipewright.operators.base import ColumnsEstimator, FittedModel
from pipewright.session import ship_library

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(c: Column) -> Column:
    """Lower-cased runs of two or more Unicode letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def whitespace_tokens(c: Column) -> Column:
    """Lower-cased text split on white space, empty pieces removed."""
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), r"\s+")
    return F.filter(parts, lambda t: t != "")


def top_terms(tokens: DataFrame, k: int) -> list[str]:
    """The k terms with the largest total count (ties by term), sorted by code point."""
    counts = (tokens.select(F.explode("tokens").alias("term")).groupBy("term").count())
    top = counts.orderBy(F.desc("count"), F.asc("term")).limit(k).collect()
    return sorted(r["term"] for r in top)


def term_counts(df: DataFrame, text_col: str, keys: list[str], k: int = 100,
                vocabulary: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Sparse long table (keys..., term, count) over the top-k vocabulary, and the vocabulary."""
    tok = df.select(*keys, word_tokens(col(text_col)).alias("tokens"))
    vocab = vocabulary if vocabulary is not None else top_terms(tok, k)
    if not vocab:
        return tok.select(*keys, F.lit(None).cast("string").alias("term"),
                          F.lit(None).cast("bigint").alias("count")).where(F.lit(False)), vocab
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="_tf")
    dense = cv.transform(tok).select(*keys, vector_to_array("_tf").alias("_c"))
    terms = F.array(*[F.lit(t) for t in vocab])
    pairs = F.filter(F.arrays_zip(terms.alias("term"), F.col("_c").alias("count")),
                     lambda s: s["count"] > 0)
    out = (dense.select(*keys, F.explode(pairs).alias("p"))
           .select(*keys, F.col("p.term").alias("term"), F.col("p.count").cast("bigint").alias("count")))
    return out, vocab


def tfidf(df: DataFrame, text_col: str, keys: list[str], k: int = 100) -> tuple[DataFrame, dict]:
    """Row-L2-normalised count x (ln((1+n)/(1+df)) + 1) over the top-k vocabulary.

    Document frequencies come from the sparse per-row counts (one
    ``groupBy(term)``, at most k groups); the per-row norm is computed inside
    the row's own count array, so rows are never regrouped.
    """
    tok = df.select(*keys, word_tokens(col(text_col)).alias("tokens")).cache()
    try:
        vocab = top_terms(tok, k)
        n = tok.count()
        if not vocab:
            empty = tok.select(*keys, F.lit(None).cast("string").alias("term"),
                               F.lit(None).cast("double").alias("weight")).where(F.lit(False))
            return empty, {}
        cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="_tf")
        dense = cv.transform(tok).select(*keys, vector_to_array("_tf").alias("_c"))
        terms = F.array(*[F.lit(t) for t in vocab])
        present = (dense.select(F.explode(F.filter(F.arrays_zip(terms.alias("term"), F.col("_c").alias("c")),
                                                   lambda z: z["c"] > 0)).alias("z"))
                   .groupBy(F.col("z.term").alias("term")).count().collect())
        dfs = {r["term"]: r["count"] for r in present}
        idf = {t: math.log((1 + n) / (1 + dfs.get(t, 0))) + 1.0 for t in vocab}
    finally:
        tok.unpersist()
    idf_arr = F.array(*[F.lit(idf[t]) for t in vocab])
    # Raw weights and the row norm are computed once per row; the division
    # happens after the explode, one scalar per emitted (row, term).
    weighted = (dense.withColumn("_w", F.zip_with(F.col("_c"), idf_arr, lambda c, i: c * i))
                .withColumn("_norm", F.sqrt(F.aggregate("_w", F.lit(0.0), lambda acc, x: acc + x * x))))
    out = (weighted.select(*keys, "_norm", F.explode(F.filter(
                F.arrays_zip(terms.alias("term"), F.col("_c").alias("count"), F.col("_w").alias("w")),
                lambda s: s["count"] > 0)).alias("p"))
           .select(*keys, F.col("p.term").alias("term"), (F.col("p.w") / F.col("_norm")).alias("weight")))
    return out, idf


class TfidfModel(FittedModel):
    """The ``output`` array: one L2-normalised TF-IDF weight per vocabulary term, zeros for a text without any."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.get_state()
        if not st["terms"]:
            return dataset.withColumn(st["output"], F.array().cast("array<double>"))
        counted = CountVectorizerModel.from_vocabulary(st["terms"], inputCol="__tokens", outputCol="__counts").transform(
            dataset.withColumn("__tokens", word_tokens(col(self.getInputCols()[0]))))
        raw = F.zip_with(vector_to_array("__counts"), F.array(*map(F.lit, st["idf"])), lambda c, i: c * i)
        norm = F.sqrt(F.aggregate("__raw", F.lit(0.0), lambda total, x: total + x * x))
        return (counted.withColumn("__raw", raw).withColumn("__norm", norm)
                .withColumn(st["output"], F.transform("__raw", lambda x: F.when(F.col("__norm") > 0, x / F.col("__norm")).otherwise(0.0)))
                .drop("__tokens", "__counts", "__raw", "__norm"))

    def fitted_params(self):
        st = self.get_state()
        return [("tfidf", self.getInputCols()[0], term, idf) for term, idf in zip(st["terms"], st["idf"])]


class TfidfVectorizer(ColumnsEstimator):
    """TF-IDF weights, as ``tfidf`` defines them, with vocabulary and document counts of the fit rows."""

    def __init__(self, text_col: str, k: int = 100, output: str = "_terms"):
        super().__init__([text_col])
        self.k, self.output = k, output

    def _fit(self, dataset: DataFrame) -> TfidfModel:
        tokens = dataset.select(word_tokens(col(self.getInputCols()[0])).alias("tokens"))
        terms = top_terms(tokens, self.k)
        found = (tokens.select(F.explode(F.array_distinct("tokens")).alias("term")).where(F.col("term").isin(terms))
                 .groupBy("term").count().collect())
        n, known = tokens.count(), {r["term"]: r["count"] for r in found}
        model = TfidfModel()
        model._set(inputCols=self.getInputCols())
        model._with_state({"terms": terms, "idf": [math.log((1 + n) / (1 + known[t])) + 1.0 for t in terms], "output": self.output})
        return model


def token_vectors(tokens: "pd.Series", size: int, seed: int) -> np.ndarray:
    """Fixed standard-normal vectors per token: a seeded 64-bit hash of the token text
    drives a counter-based generator (splitmix64), then Box-Muller.  The result
    depends only on the token and the seed, in any process on any machine."""
    import xxhash
    h = np.array([xxhash.xxh64_intdigest(t.encode("utf-8"), seed) for t in tokens], dtype=np.uint64)
    with np.errstate(over="ignore"):
        k = np.arange(1, 2 * size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        z = h[:, None] + k[None, :]
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    u = ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
    return np.sqrt(-2.0 * np.log(u[:, :size])) * np.cos(2.0 * np.pi * u[:, size:])


def _text_key(text: Column) -> Column:
    """A 96-bit key of a text (two independent hashes), so shuffles carry the key, not the text."""
    return F.struct(F.xxhash64(text).alias("h1"), F.hash(text).alias("h2"))


def mean_token_embedding(df: DataFrame, text_col: str, vectors: DataFrame, size: int,
                         tokens: Callable[[Column], Column] = whitespace_tokens) -> DataFrame:
    """``embedding``: the mean of the vectors of the row's ``tokens`` found in
    ``vectors`` (token, vec), each occurrence counted; zeros when none is found.

    Work is per distinct text (repeated texts are embedded once) and per
    distinct (text, token) pair with its count; texts travel through the
    shuffles as a 96-bit key, tokens are matched to vectors by an equi-join,
    and the weighted mean is one ``Summarizer`` aggregation per text.
    """
    text = F.coalesce(col(text_col), F.lit(""))
    pairs = (df.select(_text_key(text).alias("_k"), F.explode(tokens(text)).alias("token"))
             .groupBy("_k", "token").count())
    # The weighted vector mean is CPU-bound; a fixed hash partitioning on the
    # text key keeps it spread over the cluster (the aggregation reuses it).
    parts = df.sparkSession.sparkContext.defaultParallelism
    emb = (pairs.join(vectors, "token").repartition(parts, "_k")
           .groupBy("_k").agg(Summarizer.mean(F.col("vec"), F.col("count").cast("double")).alias("m"))
           .select("_k", vector_to_array("m").alias("embedding")))
    zeros = F.array(*[F.lit(0.0)] * size)
    return (df.withColumn("_k", _text_key(text))
            .join(emb, "_k", "left")
            .withColumn("embedding", F.coalesce(F.col("embedding"), zeros))
            .drop("_k"))


def word_means(df: DataFrame, text_col: str, known: DataFrame, size: int,
               tokens: Callable[[Column], Column] = whitespace_tokens, most_local: int = 200_000) -> DataFrame:
    """``embedding``: the mean vector of the text's ``tokens`` found in ``known`` (token once, vector array<double>); zeros when none is.

    At most ``most_local`` vectors go to the workers, so that texts stay where they are;
    more are joined to the words of each distinct text.
    """
    ship_library(df.sparkSession)
    rows = known.limit(most_local + 1).collect()
    if len(rows) > most_local:
        return mean_token_embedding(df, text_col, known.select("token", array_to_vector("vector").alias("vec")), size, tokens)
    shared = df.sparkSession.sparkContext.broadcast(
        ({r["token"]: i for i, r in enumerate(rows)}, np.array([r["vector"] for r in rows], np.float64).reshape(-1, size)))

    @pandas_udf("array<double>")
    def embed(texts: pd.Series) -> pd.Series:
        places, vectors = shared.value
        out = []
        for words in texts:
            found = [places[w] for w in words if w in places]
            out.append(vectors[found].mean(axis=0) if found else np.zeros(size))
        return pd.Series(out)

    return df.withColumn("embedding", embed(tokens(col(text_col))))


def hash_embedding(df: DataFrame, text_col: str, size: int = 50, seed: int = 42) -> DataFrame:
    """Mean of one pseudo-random normal vector per token occurrence; needs no training."""
    ship_library(df.sparkSession)

    @pandas_udf("array<double>")
    def embed(texts: pd.Series) -> pd.Series:
        out = []
        for tokens in texts:
            # Sorted tokens: equal token multisets are summed in one order.
            distinct, counts = np.unique([] if tokens is None else list(tokens), return_counts=True)
            out.append(counts @ token_vectors(distinct, size, seed) / counts.sum() if len(distinct) else np.zeros(size))
        return pd.Series(out)

    return df.withColumn("embedding", embed(whitespace_tokens(col(text_col))))


def fit_word2vec(df: DataFrame, text_col: str, size: int = 50, window: int = 5, min_count: int = 1,
                 seed: int = 42, partitions: int | None = None):
    """Skip-gram word vectors trained over whitespace tokens of every row."""
    tok = df.select(whitespace_tokens(col(text_col)).alias("tokens"))
    parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    w2v = Word2Vec(vectorSize=size, windowSize=window, minCount=min_count, seed=seed,
                   inputCol="tokens", outputCol="_emb", numPartitions=parts, maxIter=1)
    return w2v.fit(tok)


def word2vec_embedding(df: DataFrame, model, text_col: str, size: int = 50, most_local: int = 200_000) -> DataFrame:
    """Mean vector of the row's words that are in the model's vocabulary; zeros when none."""
    known = model.getVectors().select(F.col("word").alias("token"), vector_to_array("vector").alias("vector"))
    return word_means(df, text_col, known, size, most_local=most_local)
