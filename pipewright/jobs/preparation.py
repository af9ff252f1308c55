"""Row-level preparation jobs over the listings table: target filtering, missing
rows, lenient casts, feature assembly, cleaning, paging and chart points.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.jobs.common import ROW_KEYS, TRAIN_CUTOFF_SQL, is_train
from pipewright.operators import rows
from pipewright.sources.sinks import write_table
from pipewright.sources.tables import listings

log = logging.getLogger(__name__)

ORDER_KEYS = ["listing_id", "listed_at", "ingested_at"]


def drop_null_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings without a price, write the kept rows and report the counts."""
    kept, counts = rows.drop_null_target(listings(spark, data_dir), "price")
    write_table(kept, "drop_null_target", "kept_rows")
    return spark.createDataFrame([(counts["rows_in"], counts["rows_dropped"], counts["rows_left"])],
                                 "rows_in bigint, rows_dropped bigint, rows_left bigint")


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with no missing value in any column; the number left is logged."""
    kept = rows.drop_missing(listings(spark, data_dir)).select(*ROW_KEYS, "price")
    log.info("drop_missing_rows: %d rows left", kept.count())
    return kept


def to_numeric_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed-in construction year as a number; unparseable text becomes null."""
    df = listings(spark, data_dir)
    return df.select(*ROW_KEYS, "year_built_raw",
                     rows.to_numeric(F.col("year_built_raw")).alias("year_built"))


ASSEMBLED_COLUMNS = ["area", "bedrooms", "bathrooms", "stories", "parking", "lot_frontage"]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered numeric feature row of every listing."""
    df = listings(spark, data_dir)
    return rows.assemble_features(df, ASSEMBLED_COLUMNS).select(*ROW_KEYS, "features")


def from_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The photo embedding spread into columns feat_0 .. feat_7."""
    df = listings(spark, data_dir)
    return rows.from_matrix(df, "photo_embedding", 8).select(*ROW_KEYS, *[f"feat_{i}" for i in range(8)])


def combine_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (listed before the cut-off) and test parts put back together with a tag."""
    df = listings(spark, data_dir).select("listing_id", "listed_at", "price")
    return rows.combine_splits(df.where(is_train()), df.where(~is_train()))


def clean_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN and infinities become null, also inside the embedding; written as JSON lines."""
    df = listings(spark, data_dir).select(*ROW_KEYS, "lot_frontage", "photo_embedding")
    cleaned = rows.clean_non_finite(df)
    write_table(cleaned, "clean_non_finite", "listings_json", fmt="json")
    return cleaned


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric listing columns whose name contains 'ROOM' (case ignored), target left out."""
    df = listings(spark, data_dir)
    names = rows.select_features(df, kinds=["numerical"], contains="ROOM", target="price")
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                 "position int, column_name string")


def preview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (rows 101 to 150) of the listings viewer, text cut to 500 characters."""
    df = listings(spark, data_dir).select(*ORDER_KEYS, "region_code", "price", "description")
    page = rows.preview_page(df, ORDER_KEYS, page=3, page_size=50, max_chars=500)
    return page.select("row_no", "listing_id", "listed_at", "region_code", "price",
                       "description", "total_rows")


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points of area against price for the first 150 listings in key order."""
    return rows.chart_series(listings(spark, data_dir), "area", "price", ORDER_KEYS, 150)


NULL_TARGET_COUNTS_SQL = """
SELECT count(*) AS rows_in, count_if(price IS NULL) AS rows_dropped,
       count(price) AS rows_left FROM listings
"""

COMPLETE_ROWS_SQL = """
SELECT listing_id, listed_at, ingested_at, price FROM listings
WHERE listing_id IS NOT NULL AND dataset_id IS NOT NULL AND region_code IS NOT NULL
  AND listed_at IS NOT NULL AND ingested_at IS NOT NULL AND price IS NOT NULL
  AND area IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
  AND stories IS NOT NULL AND mainroad IS NOT NULL AND guestroom IS NOT NULL
  AND basement IS NOT NULL AND hotwaterheating IS NOT NULL AND airconditioning IS NOT NULL
  AND parking IS NOT NULL AND prefarea IS NOT NULL AND furnishingstatus IS NOT NULL
  AND lot_frontage IS NOT NULL AND NOT isnan(lot_frontage) AND year_built_raw IS NOT NULL
  AND description IS NOT NULL AND photo_embedding IS NOT NULL AND sold_90d IS NOT NULL
"""

LENIENT_YEAR_SQL = r"""
SELECT listing_id, listed_at, ingested_at, year_built_raw,
       CASE WHEN regexp_full_match(trim(year_built_raw, ' '),
                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(year_built_raw, ' ') AS DOUBLE) END AS year_built
FROM listings
"""

ASSEMBLED_FEATURES_SQL = "SELECT listing_id, listed_at, ingested_at, [" + ", ".join(
    f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
    for c in ASSEMBLED_COLUMNS) + "] AS features FROM listings"

EMBEDDING_COLUMNS_SQL = "SELECT listing_id, listed_at, ingested_at, " + ", ".join(
    f"CAST(photo_embedding[{i + 1}] AS DOUBLE) AS feat_{i}" for i in range(8)) + " FROM listings"

COMBINED_SPLITS_SQL = f"""
SELECT listing_id, listed_at, price,
       CASE WHEN listed_at < {TRAIN_CUTOFF_SQL} THEN 'train' ELSE 'test' END AS _split
FROM listings
"""

FINITE_VALUES_SQL = """
SELECT listing_id, listed_at, ingested_at,
       CASE WHEN isfinite(lot_frontage) THEN lot_frontage END AS lot_frontage,
       list_transform(photo_embedding, lambda x: CASE WHEN isfinite(x) THEN x END) AS photo_embedding
FROM listings
"""

ROOM_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position,
       column_name
FROM (SELECT column_name, ordinal_position FROM information_schema.columns
      WHERE table_name = 'listings'
        AND data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'HUGEINT')
        AND lower(column_name) LIKE '%room%' AND column_name <> 'price')
"""

PREVIEW_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY listing_id, listed_at, ingested_at) AS row_no,
         listing_id, listed_at, region_code, price, substring(description, 1, 500) AS description,
         count(*) OVER () AS total_rows
  FROM listings)
WHERE row_no BETWEEN 101 AND 150
"""

CHART_POINTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listing_id, listed_at, ingested_at) AS INTEGER) AS point,
       CAST(area AS DOUBLE) AS x, coalesce(CAST(price AS DOUBLE), 0.0) AS y
FROM listings
ORDER BY listing_id, listed_at, ingested_at
LIMIT 150
"""
