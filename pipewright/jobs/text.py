"""Text-feature jobs over listing descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipewright.jobs.common import ROW_KEYS
from pipewright.operators import text
from pipewright.session import run_folder
from pipewright.sources.tables import listings, spread


def vectorize_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of descriptions over the 100 most frequent terms; vocabulary saved in order."""
    df = spread(listings(spark, data_dir).select(*ROW_KEYS, "description"))
    counts, vocab = text.term_counts(df, "description", ROW_KEYS, 100)
    spark.createDataFrame([(i, t) for i, t in enumerate(vocab)], "position int, term string") \
        .write.parquet(f"{run_folder(spark, 'vectorize_count')}/vocabulary")
    return counts


def vectorize_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights over the 100 most frequent terms; vocabulary and idf saved."""
    df = spread(listings(spark, data_dir).select(*ROW_KEYS, "description"))
    weights, idf = text.tfidf(df, "description", ROW_KEYS, 100)
    spark.createDataFrame(sorted(idf.items()), "term string, idf double") \
        .write.parquet(f"{run_folder(spark, 'vectorize_tfidf')}/idf")
    return weights


def embed_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-free description embeddings: mean of fixed per-token normal vectors."""
    df = spread(listings(spark, data_dir).select(*ROW_KEYS, "description"))
    return text.hash_embedding(df, "description", 50, 42).select(*ROW_KEYS, "embedding")


def embed_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors learned from all descriptions; each listing is the mean of its words' vectors."""
    df = spread(listings(spark, data_dir).select(*ROW_KEYS, "description"))
    model = text.fit_word2vec(df, "description", 50, 5, 1, 42)
    model.getVectors().write.parquet(f"{run_folder(spark, 'embed_word2vec')}/word_vectors")
    return text.word2vec_embedding(df, model, "description", 50).select(*ROW_KEYS, "embedding")


_TOKENS = r"regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}_]{2,}')"

TERM_COUNTS_SQL = f"""
WITH t AS (SELECT listing_id, listed_at, ingested_at, row_number() OVER () AS rid,
                  {_TOKENS} AS toks FROM listings),
e AS (SELECT rid, listing_id, listed_at, ingested_at, unnest(toks) AS term FROM t),
v AS (SELECT term FROM (SELECT term, count(*) AS n FROM e GROUP BY 1) ORDER BY n DESC, term LIMIT 100)
SELECT listing_id, listed_at, ingested_at, term, count(*) AS count
FROM e JOIN v USING (term) GROUP BY rid, listing_id, listed_at, ingested_at, term
"""

TFIDF_WEIGHTS_SQL = f"""
WITH t AS (SELECT listing_id, listed_at, ingested_at, row_number() OVER () AS rid,
                  {_TOKENS} AS toks FROM listings),
e AS (SELECT rid, listing_id, listed_at, ingested_at, unnest(toks) AS term FROM t),
v AS (SELECT term FROM (SELECT term, count(*) AS n FROM e GROUP BY 1) ORDER BY n DESC, term LIMIT 100),
c AS (SELECT rid, listing_id, listed_at, ingested_at, term, count(*) AS cnt
      FROM e JOIN v USING (term) GROUP BY rid, listing_id, listed_at, ingested_at, term),
n AS (SELECT count(*) AS n FROM listings),
idf AS (SELECT term, ln((1 + n) / (1 + count(DISTINCT rid))) + 1 AS idf FROM c, n GROUP BY term, n),
w AS (SELECT c.*, cnt * idf AS w FROM c JOIN idf USING (term))
SELECT listing_id, listed_at, ingested_at, term, w / sqrt(sum(w * w) OVER (PARTITION BY rid)) AS weight
FROM w
"""
