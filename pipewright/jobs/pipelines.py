"""End-to-end flows over listings: fit a bundle, evaluate it, save it, and score
tables or streams with it.

The price bundle (the showcase flow) is: mean fill of the house counts,
one-hot of the seven yes/no and furnishing columns, standardisation with the
training mean and population deviation, and least squares.  Its training rows
are a seeded, exact 80/20 holdout of the listings with a price.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.jobs.common import CATEGORY_COLUMNS, HOUSE_COUNTS, ROW_KEYS, is_train
from pipewright.operators import metrics, split
from pipewright.operators.encode import LabelEncoder
from pipewright.operators.features import fit_array_features
from pipewright.operators.linear import LeastSquares
from pipewright.operators.linear_groups import fit_by_group, predict_by_group
from pipewright.operators.scale import MinMaxScaler
from pipewright.plans.bundle import Bundle, fitted_parameters, load_bundle, save_bundle
from pipewright.plans.pipeline import fit_pipeline
from pipewright.session import run_folder
from pipewright.sources.tables import listings, read_table, spread
from pipewright.streaming.predict import run_prediction_stream

SEED = 42
PRICE_RAW = HOUSE_COUNTS + CATEGORY_COLUMNS
SOLD_NUMERIC = ["price"] + HOUSE_COUNTS


def fit_bundle(train: DataFrame, numeric: list[str], categorical: list[str], target: str,
               model: str = "ols", standardize: bool = True) -> Bundle:
    """Fit mean fill, one-hot, standardisation and a model on ``train`` as one bundle."""
    prep, names = fit_array_features(train, numeric, categorical, standardize)
    cur = spread(prep.transform(train).select("features", F.col(target).cast("double").alias("label"))).cache()
    try:
        if model == "ols":
            fitted = LeastSquares(numFeatures=len(names), method="ols").fit(cur)
            task, extra = "regression", {}
        else:
            fitted = LogisticRegression(maxIter=100, regParam=0.0, tol=1e-6, family="binomial").fit(cur)
            classes = sorted(r[0] for r in cur.select("label").distinct().collect())
            task, extra = "classification", {"classes": classes}
    finally:
        cur.unpersist()
    return Bundle(PipelineModel([*prep.stages, fitted]), list(numeric) + list(categorical), target, names,
                  task, extra)


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings(spark, data_dir).where(F.col("price").isNotNull())


def fit_price_bundle(spark: SparkSession, data_dir: str) -> tuple[Bundle, DataFrame, dict]:
    """The showcase price bundle and the tagged rows it was fitted on."""
    tagged, counts = split.holdout_split(price_rows(spark, data_dir), 0.2, SEED, target="price")
    tagged = tagged.cache()
    bundle = fit_bundle(tagged.where(F.col("_split") == "train"), HOUSE_COUNTS, CATEGORY_COLUMNS, "price")
    return bundle, tagged, counts


def train_price_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill, encode, split 80/20, standardise and fit least squares for price; test metrics.

    Saves the bundle and its fitted parameters, and records each row's part.
    """
    bundle, tagged, counts = fit_price_bundle(spark, data_dir)
    folder = run_folder(spark, "train_price_regressor")
    save_bundle(bundle, f"{folder}/bundle")
    fitted_parameters(spark, bundle.model).write.parquet(f"{folder}/fitted_params")
    tagged.select(*ROW_KEYS, "_split").write.parquet(f"{folder}/split")
    scored = bundle.transform(tagged.where(F.col("_split") == "test"))
    s = metrics.regression_summary(scored, "price", "prediction")
    tagged.unpersist()
    return spark.createDataFrame(
        [(counts["n_train"], counts["n_test"], s["mse"], s["rmse"], s["mae"], s["r2"], s["explained_variance"])],
        "n_train bigint, n_test bigint, mse double, rmse double, mae double, r2 double, "
        "explained_variance double")


def train_sold_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill, encode, split 80/20, standardise and fit logistic regression for the sold label."""
    rows = listings(spark, data_dir).where(F.col("sold_90d").isNotNull())
    tagged, counts = split.holdout_split(rows, 0.2, SEED, target="sold_90d")
    tagged = tagged.cache()
    bundle = fit_bundle(tagged.where(F.col("_split") == "train"), SOLD_NUMERIC, CATEGORY_COLUMNS,
                        "sold_90d", model="logistic")
    folder = run_folder(spark, "train_sold_classifier")
    save_bundle(bundle, f"{folder}/bundle")
    scored = (bundle.transform(tagged.where(F.col("_split") == "test"))
              .select(*ROW_KEYS, F.col("sold_90d").alias("actual"),
                      F.col("prediction").cast("int").alias("prediction")).cache())
    scored.write.parquet(f"{folder}/test_predictions")
    s = metrics.classification_summary(scored, "actual", "prediction")
    scored.unpersist()
    tagged.unpersist()
    c = s["counts"]
    w = s["weighted"]
    return spark.createDataFrame(
        [(counts["n_train"], counts["n_test"], s["accuracy"], w["precision"], w["recall"], w["f1"],
          c.get((0, 0), 0), c.get((0, 1), 0), c.get((1, 0), 0), c.get((1, 1), 0))],
        "n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double, "
        "tn bigint, fp bigint, fn bigint, tp bigint")


CHAIN_CATEGORIES = ["airconditioning", "furnishingstatus"]


def _fit_chain(spark: SparkSession, data_dir: str):
    rows = price_rows(spark, data_dir)
    train = rows.where(is_train()).cache()
    bundle = fit_bundle(train, HOUSE_COUNTS, CHAIN_CATEGORIES, "price")
    n_fit = train.count()
    train.unpersist()
    return rows, bundle, n_fit


def fit_step_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill, one-hot, standardise and least squares fitted as one chain on the training rows;
    one row per stage with the feature count after it.  The chain is saved as one bundle."""
    _, bundle, n_fit = _fit_chain(spark, data_dir)
    folder = run_folder(spark, "fit_step_chain")
    save_bundle(bundle, f"{folder}/bundle")
    n_onehot = bundle.model.stages[1].output_size()
    n = len(HOUSE_COUNTS)
    rows = [(1, "impute_mean", n, n_fit), (2, "encode_onehot", n + n_onehot, n_fit),
            (3, "scale_standard", n + n_onehot, n_fit), (4, "linear_regression", n + n_onehot, n_fit)]
    return spark.createDataFrame(rows, "stage_no int, stage_name string, n_features int, n_fit_rows bigint")


def stage_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priced listings as they stand after the chain's second stage (fill, then one-hot)."""
    rows, bundle, _ = _fit_chain(spark, data_dir)
    imp, onehot = bundle.model.stages[0], bundle.model.stages[1]
    n_cols = len(HOUSE_COUNTS) + onehot.output_size()
    after_fill = imp.transform(rows)
    return after_fill.select(*ROW_KEYS, F.col("area"),
                             onehot.hot_column("furnishingstatus").alias("furnishingstatus_hot"),
                             F.lit(n_cols).alias("n_feature_columns"))


def predict_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted chain's price predictions beside the actual price for held-out rows."""
    rows, bundle, _ = _fit_chain(spark, data_dir)
    held = rows.where(~is_train())
    return bundle.transform(held).select(*ROW_KEYS, F.col("price").alias("actual"),
                                         F.col("prediction").cast("double"))


def save_load_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the price bundle, load it in a fresh session and score every listing with both."""
    bundle, tagged, _ = fit_price_bundle(spark, data_dir)
    tagged.unpersist()
    path = f"{run_folder(spark, 'save_load_bundle')}/bundle"
    save_bundle(bundle, path)
    fresh = spark.newSession()
    loaded = load_bundle(fresh, path)
    if loaded.raw_columns != PRICE_RAW or loaded.target != "price":
        raise ValueError("the loaded manifest does not match the saved bundle")
    df = listings(spark, data_dir)
    # Keep copies of the raw inputs so the second bundle also sees raw values
    # (fitted stages replace their columns in place); both are projections.
    raw = df.select(*ROW_KEYS, *PRICE_RAW, *[F.col(c).alias(f"__raw_{c}") for c in PRICE_RAW])
    first = (bundle.transform(raw)
             .select(*ROW_KEYS, F.col("prediction").alias("prediction_fitted"),
                     *[F.col(f"__raw_{c}").alias(c) for c in PRICE_RAW]))
    return (loaded.transform(first)
            .select(*ROW_KEYS, "prediction_fitted", F.col("prediction").alias("prediction_loaded")))


def score_listings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listing with the saved price bundle and write the predictions."""
    bundle, tagged, _ = fit_price_bundle(spark, data_dir)
    tagged.unpersist()
    folder = run_folder(spark, "score_listings_batch")
    save_bundle(bundle, f"{folder}/bundle")
    loaded = load_bundle(spark, f"{folder}/bundle")
    scored = loaded.transform(listings(spark, data_dir)).select(*ROW_KEYS, F.col("prediction").cast("double"))
    scored.write.parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")


EXPORT_ORDER = ["area", "bedrooms", "price", "mainroad", "furnishingstatus"]


def export_fitted_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label codes of main road and furnishing, and min/max of area, bedrooms and price, as a
    long table with each column's place in the feature order; written beside the bundle."""
    rows = price_rows(spark, data_dir)
    label = LabelEncoder(["mainroad", "furnishingstatus"], null_category=False).fit(rows)
    minmax = MinMaxScaler(["area", "bedrooms", "price"]).fit(rows)
    model = PipelineModel([label, minmax])
    folder = run_folder(spark, "export_fitted_params")
    model.write().save(f"{folder}/bundle")
    pos = {c: i for i, c in enumerate(EXPORT_ORDER)}
    out = []
    for s, c, k, v in label.fitted_params():
        out.append(("label", c, k, float(v), pos[c]))
    for s, c, k, v in minmax.fitted_params():
        out.append(("minmax", c, k, None if v is None else float(v), pos[c]))
    table = spark.createDataFrame(out, "stage string, column_name string, key string, value double, "
                                       "position int")
    table.write.parquet(f"{folder}/fitted_params")
    return table


def predict_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prediction requests as a stream, once per request id, with the price bundle.

    The query runs twice on the same checkpoint; the second run must add
    nothing, which is what a restart after a stop looks like.
    """
    bundle, tagged, _ = fit_price_bundle(spark, data_dir)
    tagged.unpersist()
    folder = run_folder(spark, "predict_request_stream")
    save_bundle(bundle, f"{folder}/bundle")
    loaded = load_bundle(spark, f"{folder}/bundle")
    source = f"{data_dir.rstrip('/')}/predict_requests*.parquet"
    for _ in range(2):
        run_prediction_stream(spark, source, loaded, f"{folder}/predictions", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/predictions")


def score_requests_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request with the price model of the dataset that its pipeline loads.

    One aggregation fits the models of all datasets. They are saved with their
    feature order, and the saved ones are joined to the requests.
    """
    folder = run_folder(spark, "score_requests_by_dataset")
    fit_by_group(listings(spark, data_dir), "dataset_id", HOUSE_COUNTS, CHAIN_CATEGORIES, "price").write.parquet(f"{folder}/models")
    graphs = read_table(spark, data_dir, "saved_graphs").groupBy("graph_id").agg(F.max_by("dataset_id", "version").alias("dataset_id"))
    requests = read_table(spark, data_dir, "predict_requests").select("request_id", "graph_id", "inputs").dropDuplicates(["request_id"])
    scored = requests.join(graphs, "graph_id", "left").join(spark.read.parquet(f"{folder}/models"), "dataset_id", "left")
    prediction = predict_by_group([F.col(f"inputs.{c}") for c in HOUSE_COUNTS], {c: F.col(f"inputs.{c}") for c in CHAIN_CATEGORIES})
    return scored.select("request_id", "graph_id", "dataset_id", F.coalesce("n_fit_rows", F.lit(0)).alias("n_fit_rows"), prediction.alias("prediction"))


TEXT_CHAIN = [
    ("vectorize_tfidf", {"col": "description", "output": "_terms"}),
    ("impute_mean", {"cols": SOLD_NUMERIC}),
    ("encode_onehot_array", {"cols": CHAIN_CATEGORIES, "output": "_onehot"}),
    ("assemble_arrays", {"cols": SOLD_NUMERIC, "arrays": ["_terms", "_onehot"], "output": "_raw"}),
    ("scale_vector", {"col": "_raw", "output": "_scaled"}),
    ("pca", {"k": 2, "col": "_scaled"}),  # scaled features have mean 0, so projections are centred
    ("logistic_regression", {"target": "sold_90d"}),
]


def train_text_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description terms, house counts and categories, projected on two components, classify which test listings sell.

    All steps are fitted on training rows and saved as one bundle with each
    step's feature count; the saved bundle scores the raw test rows.
    """
    rows = listings(spark, data_dir).where(F.col("sold_90d").isNotNull())
    train = spread(rows.where(is_train())).cache()
    try:
        model = fit_pipeline(train, TEXT_CHAIN)
    finally:
        train.unpersist()
    terms, categories = len(model.stages[0].get_state()["terms"]), model.stages[2].output_size()
    raw = [len(SOLD_NUMERIC), len(CHAIN_CATEGORIES)]
    sizes = [terms + sum(raw)] * 2 + [terms + raw[0] + categories] * 3 + [2, 2]
    folder = run_folder(spark, "train_text_chain")
    steps = [(i, name, n) for i, ((name, _), n) in enumerate(zip(TEXT_CHAIN, sizes), 1)]
    spark.createDataFrame(steps, "step_no int, step_name string, n_features int").write.parquet(f"{folder}/steps")
    save_bundle(Bundle(model, ["description", *SOLD_NUMERIC, *CHAIN_CATEGORIES], "sold_90d", ["component_1", "component_2"], "classification"),
                f"{folder}/bundle")
    scored = load_bundle(spark, f"{folder}/bundle").transform(rows.where(~is_train()))
    return scored.select(*ROW_KEYS, F.col("sold_90d").alias("actual"), F.col("prediction").cast("int"),
                         vector_to_array("probability")[1].alias("probability"))


_PRICED_TRAIN = "price IS NOT NULL AND listed_at < TIMESTAMP '2026-01-01 00:00:00'"
_ONEHOT_COUNT = ("(SELECT count(DISTINCT coalesce(airconditioning, 'nan')) FROM listings WHERE {t}) + "
                 "(SELECT count(DISTINCT coalesce(furnishingstatus, 'nan')) FROM listings WHERE {t})"
                 ).format(t=_PRICED_TRAIN)

EXPORTED_PARAMS_SQL = """
WITH r AS (SELECT * FROM listings WHERE price IS NOT NULL),
codes AS (
  SELECT 'mainroad' AS c, v, row_number() OVER (ORDER BY v) - 1 AS code
    FROM (SELECT DISTINCT mainroad AS v FROM r WHERE mainroad IS NOT NULL)
  UNION ALL
  SELECT 'furnishingstatus', v, row_number() OVER (ORDER BY v) - 1
    FROM (SELECT DISTINCT furnishingstatus AS v FROM r WHERE furnishingstatus IS NOT NULL))
SELECT 'label' AS stage, c AS column_name, v AS key, CAST(code AS DOUBLE) AS value,
       CAST(CASE c WHEN 'mainroad' THEN 3 ELSE 4 END AS INTEGER) AS position FROM codes
UNION ALL SELECT 'minmax', 'area', 'data_min', min(area)::DOUBLE, 0 FROM r
UNION ALL SELECT 'minmax', 'area', 'data_max', max(area)::DOUBLE, 0 FROM r
UNION ALL SELECT 'minmax', 'bedrooms', 'data_min', min(bedrooms)::DOUBLE, 1 FROM r
UNION ALL SELECT 'minmax', 'bedrooms', 'data_max', max(bedrooms)::DOUBLE, 1 FROM r
UNION ALL SELECT 'minmax', 'price', 'data_min', min(price)::DOUBLE, 2 FROM r
UNION ALL SELECT 'minmax', 'price', 'data_max', max(price)::DOUBLE, 2 FROM r
"""

STEP_CHAIN_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM listings WHERE {_PRICED_TRAIN}),
k AS (SELECT {_ONEHOT_COUNT} AS k)
SELECT 1 AS stage_no, 'impute_mean' AS stage_name, 5 AS n_features, n AS n_fit_rows FROM n
UNION ALL SELECT 2, 'encode_onehot', CAST(5 + k AS INTEGER), n FROM n, k
UNION ALL SELECT 3, 'scale_standard', CAST(5 + k AS INTEGER), n FROM n, k
UNION ALL SELECT 4, 'linear_regression', CAST(5 + k AS INTEGER), n FROM n, k
"""

STAGE_TWO_SQL = f"""
WITH m AS (SELECT avg(area::DOUBLE) AS a FROM listings WHERE {_PRICED_TRAIN}),
cats AS (SELECT DISTINCT coalesce(furnishingstatus, 'nan') AS v FROM listings WHERE {_PRICED_TRAIN})
SELECT l.listing_id, l.listed_at, l.ingested_at, coalesce(l.area::DOUBLE, m.a) AS area,
       CASE WHEN c.v IS NOT NULL THEN 'furnishingstatus_' || c.v END AS furnishingstatus_hot,
       CAST(5 + ({_ONEHOT_COUNT}) AS INTEGER) AS n_feature_columns
FROM listings l CROSS JOIN m LEFT JOIN cats c ON c.v = coalesce(l.furnishingstatus, 'nan')
WHERE l.price IS NOT NULL
"""
