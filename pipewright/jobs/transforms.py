"""Imputation, encoding and scaling jobs over listings.

Each fits on the training rows (listed before the cut-off) and applies the
fitted transform to every row; the fitted model and its parameters are saved
under the job's run folder.  The ``*_SQL`` constants state the same results
in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.jobs.common import ROW_KEYS, TRAIN_CUTOFF_SQL, is_train
from pipewright.operators import encode, impute, scale
from pipewright.operators.base import FittedModel
from pipewright.session import run_folder
from pipewright.sources.tables import listings

IMPUTED = ["price", "area", "bedrooms", "bathrooms", "stories", "parking", "lot_frontage"]
MODE_COLUMNS = ["bedrooms", "parking", "lot_frontage", "mainroad", "furnishingstatus", "year_built_raw"]
ENCODED = ["furnishingstatus", "mainroad"]
SCALED = ["area", "bedrooms", "lot_frontage"]


def save_fitted(spark: SparkSession, model: FittedModel, job: str) -> str:
    """Save the model and its parameters as a table beside it."""
    folder = run_folder(spark, job)
    model.write().save(f"{folder}/model")
    rows = [(s, c, k, None if v is None else float(v)) for s, c, k, v in model.fitted_params()]
    spark.createDataFrame(rows, "stage string, column_name string, key string, value double") \
        .write.parquet(f"{folder}/fitted_params")
    return folder


def _fit_apply(spark, data_dir, est, job, cols):
    df = listings(spark, data_dir)
    model = est.fit(df.where(is_train()))
    save_fitted(spark, model, job)
    return model.transform(df).select(*ROW_KEYS, *cols)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numbers filled with each column's training mean."""
    return _fit_apply(spark, data_dir, impute.MeanImputer(IMPUTED), "impute_mean", IMPUTED)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numbers filled with each column's exact training median."""
    return _fit_apply(spark, data_dir, impute.MedianImputer(IMPUTED), "impute_median", IMPUTED)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numbers and text filled with each column's most frequent training value."""
    return _fit_apply(spark, data_dir, impute.ModeImputer(MODE_COLUMNS), "impute_mode", MODE_COLUMNS)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Furnishing status and main-road access as 0-based codes; unseen values get 0."""
    return _fit_apply(spark, data_dir, encode.LabelEncoder(ENCODED), "encode_label", ENCODED)


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Furnishing status and main-road access as ordinal doubles; unseen values get -1."""
    return _fit_apply(spark, data_dir, encode.OrdinalEncoder(ENCODED), "encode_ordinal", ENCODED)


def encode_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and furnishing status replaced by their mean training price."""
    cols = ["region_code", "furnishingstatus"]
    return _fit_apply(spark, data_dir, encode.TargetMeanEncoder(cols, target="price"),
                      "encode_target_mean", cols)


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot columns for furnishing status and main-road access.

    Writes the wide 0.0/1.0 table and the category lists, and returns one row
    per listing and feature naming the column that holds 1.0.
    """
    df = listings(spark, data_dir)
    model = encode.OneHotEncoder(ENCODED).fit(df.where(is_train()))
    folder = save_fitted(spark, model, "encode_onehot")
    wide = model.transform(df.select(*ROW_KEYS, *ENCODED))
    phys, names = model.output_columns(), model.display_names()
    from pipewright.functions.columns import unique_names
    wide.select(*ROW_KEYS, *[F.col(p).alias(n) for p, n in zip(phys, unique_names(names))]) \
        .write.parquet(f"{folder}/wide")
    cats = model.get_state()["categories"]
    parts = [F.struct(F.lit(c).alias("feature"), model.hot_column(c).alias("hot_column"),
                      F.lit(len(cats[c])).alias("n_columns")) for c in ENCODED]
    return (df.select(*ROW_KEYS, F.explode(F.array(*parts)).alias("s"))
            .select(*ROW_KEYS, "s.feature", "s.hot_column", "s.n_columns"))


def encode_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class list of furnishing status as a target: label, 0-based code, row count."""
    return encode.encode_target_labels(listings(spark, data_dir), "furnishingstatus")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised with training mean and population deviation."""
    return _fit_apply(spark, data_dir, scale.StandardScaler(SCALED), "scale_standard", SCALED)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped so the training minimum and maximum become 0 and 1."""
    return _fit_apply(spark, data_dir, scale.MinMaxScaler(SCALED), "scale_minmax", SCALED)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred on the exact training median, divided by the interquartile range."""
    return _fit_apply(spark, data_dir, scale.RobustScaler(SCALED), "scale_robust", SCALED)


def scale_robust_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling with sketch quartiles, for tables too large for exact ones."""
    return _fit_apply(spark, data_dir, scale.RobustScaler(SCALED, approx=True),
                      "scale_robust_approx", SCALED)


def scale_maxabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divided by the largest absolute training value."""
    return _fit_apply(spark, data_dir, scale.MaxAbsScaler(SCALED), "scale_maxabs", SCALED)


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area, bedrooms and bathrooms scaled to unit L2 norm per row."""
    cols = ["area", "bedrooms", "bathrooms"]
    df = listings(spark, data_dir)
    return scale.RowNormalizer(cols, "l2").transform(df).select(*ROW_KEYS, *cols)


def _fin(c: str) -> str:
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


_TRAIN = f"listed_at < {TRAIN_CUTOFF_SQL}"

MEAN_FILLED_SQL = ("WITH f AS (SELECT " + ", ".join(f"avg({_fin(c)}) AS {c}" for c in IMPUTED)
                   + f" FROM listings WHERE {_TRAIN}) SELECT listing_id, listed_at, ingested_at, "
                   + ", ".join(f"coalesce({_fin('l.' + c)}, f.{c}) AS {c}" for c in IMPUTED)
                   + " FROM listings l, f")

MEDIAN_FILLED_SQL = ("WITH f AS (SELECT " + ", ".join(f"quantile_cont({_fin(c)}, 0.5) AS {c}" for c in IMPUTED)
                     + f" FROM listings WHERE {_TRAIN}) SELECT listing_id, listed_at, ingested_at, "
                     + ", ".join(f"coalesce({_fin('l.' + c)}, f.{c}) AS {c}" for c in IMPUTED)
                     + " FROM listings l, f")


def _mode_sql(c: str, numeric: bool, floating: bool) -> str:
    val = f"CASE WHEN NOT isnan({c}) THEN {c} END" if floating else c
    default = "0" if numeric else "'0'"
    return (f"(SELECT coalesce((SELECT v FROM (SELECT {val} AS v, count(*) AS n FROM listings "
            f"WHERE {_TRAIN} AND {val} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1), {default}))")


MODE_FILLED_SQL = ("SELECT listing_id, listed_at, ingested_at, "
                   f"coalesce(bedrooms, {_mode_sql('bedrooms', True, False)}) AS bedrooms, "
                   f"coalesce(parking, {_mode_sql('parking', True, False)}) AS parking, "
                   f"coalesce(CASE WHEN NOT isnan(lot_frontage) THEN lot_frontage END, "
                   f"{_mode_sql('lot_frontage', True, True)}) AS lot_frontage, "
                   f"coalesce(mainroad, {_mode_sql('mainroad', False, False)}) AS mainroad, "
                   f"coalesce(furnishingstatus, {_mode_sql('furnishingstatus', False, False)}) AS furnishingstatus, "
                   f"coalesce(year_built_raw, {_mode_sql('year_built_raw', False, False)}) AS year_built_raw "
                   "FROM listings")


def _codes_sql(c: str) -> str:
    return (f"(SELECT v, CAST(row_number() OVER (ORDER BY v = 'nan', v) - 1 AS INTEGER) AS code "
            f"FROM (SELECT DISTINCT coalesce(CAST({c} AS VARCHAR), 'nan') AS v FROM listings "
            f"WHERE {_TRAIN}))")


LABEL_CODES_SQL = f"""
SELECT l.listing_id, l.listed_at, l.ingested_at,
       coalesce(a.code, 0) AS furnishingstatus, coalesce(b.code, 0) AS mainroad
FROM listings l
LEFT JOIN {_codes_sql('furnishingstatus')} a ON a.v = coalesce(l.furnishingstatus, 'nan')
LEFT JOIN {_codes_sql('mainroad')} b ON b.v = coalesce(l.mainroad, 'nan')
"""

ORDINAL_CODES_SQL = f"""
SELECT l.listing_id, l.listed_at, l.ingested_at,
       coalesce(CAST(a.code AS DOUBLE), -1.0) AS furnishingstatus,
       coalesce(CAST(b.code AS DOUBLE), -1.0) AS mainroad
FROM listings l
LEFT JOIN {_codes_sql('furnishingstatus')} a ON a.v = coalesce(l.furnishingstatus, 'nan')
LEFT JOIN {_codes_sql('mainroad')} b ON b.v = coalesce(l.mainroad, 'nan')
"""

ONEHOT_HOT_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT l.listing_id, l.listed_at, l.ingested_at, '{c}' AS feature,
        CASE WHEN k.v IS NOT NULL THEN '{c}_' || k.v END AS hot_column,
        CAST((SELECT count(*) FROM {_codes_sql(c)}) AS INTEGER) AS n_columns
      FROM listings l LEFT JOIN {_codes_sql(c)} k ON k.v = coalesce(l.{c}, 'nan')"""
    for c in ENCODED)

TARGET_MEANS_SQL = f"""
WITH fit AS (SELECT * FROM listings WHERE {_TRAIN} AND price IS NOT NULL),
g AS (SELECT avg(CAST(price AS DOUBLE)) AS m FROM fit),
r AS (SELECT region_code AS v, avg(CAST(price AS DOUBLE)) AS m FROM fit
      WHERE region_code IS NOT NULL GROUP BY 1),
f AS (SELECT furnishingstatus AS v, avg(CAST(price AS DOUBLE)) AS m FROM fit
      WHERE furnishingstatus IS NOT NULL GROUP BY 1)
SELECT l.listing_id, l.listed_at, l.ingested_at,
       coalesce(r.m, g.m) AS region_code, coalesce(f.m, g.m) AS furnishingstatus
FROM listings l CROSS JOIN g
LEFT JOIN r ON r.v = l.region_code
LEFT JOIN f ON f.v = l.furnishingstatus
"""

TARGET_LABELS_SQL = """
SELECT furnishingstatus AS label,
       CAST(row_number() OVER (ORDER BY furnishingstatus) - 1 AS INTEGER) AS code,
       count(*) AS n_rows
FROM listings WHERE furnishingstatus IS NOT NULL GROUP BY 1
"""


def _affine_sql(stats: str, expr: str) -> str:
    cols = ", ".join(expr.format(c=c, x=_fin('l.' + c)) for c in SCALED)
    return f"WITH s AS (SELECT {stats} FROM listings WHERE {_TRAIN}) " \
           f"SELECT listing_id, listed_at, ingested_at, {cols} FROM listings l, s"


STANDARD_SCALED_SQL = _affine_sql(
    ", ".join(f"avg({_fin(c)}) AS m_{c}, coalesce(nullif(stddev_pop({_fin(c)}), 0), 1) AS s_{c}"
              for c in SCALED),
    "({x} - m_{c}) / s_{c} AS {c}")

MINMAX_SCALED_SQL = _affine_sql(
    ", ".join(f"min({_fin(c)}) AS lo_{c}, CASE WHEN max({_fin(c)}) > min({_fin(c)}) "
              f"THEN max({_fin(c)}) - min({_fin(c)}) ELSE 1 END AS r_{c}" for c in SCALED),
    "({x} - lo_{c}) / r_{c} AS {c}")

ROBUST_SCALED_SQL = _affine_sql(
    ", ".join(f"quantile_cont({_fin(c)}, 0.5) AS m_{c}, coalesce(nullif(quantile_cont({_fin(c)}, 0.75) "
              f"- quantile_cont({_fin(c)}, 0.25), 0), 1) AS s_{c}" for c in SCALED),
    "({x} - m_{c}) / s_{c} AS {c}")

MAXABS_SCALED_SQL = _affine_sql(
    ", ".join(f"coalesce(nullif(max(abs({_fin(c)})), 0), 1) AS a_{c}" for c in SCALED),
    "{x} / a_{c} AS {c}")

L2_NORMALIZED_SQL = """
SELECT listing_id, listed_at, ingested_at,
       CASE WHEN n IS NULL THEN NULL WHEN n = 0 THEN a ELSE a / n END AS area,
       CASE WHEN n IS NULL THEN NULL WHEN n = 0 THEN b ELSE b / n END AS bedrooms,
       CASE WHEN n IS NULL THEN NULL WHEN n = 0 THEN c ELSE c / n END AS bathrooms
FROM (SELECT *, sqrt(a * a + b * b + c * c) AS n FROM (
  SELECT listing_id, listed_at, ingested_at, CAST(area AS DOUBLE) AS a,
         CAST(bedrooms AS DOUBLE) AS b, CAST(bathrooms AS DOUBLE) AS c FROM listings))
"""
