"""Jobs over uploaded CSV files: parse, register, profile and audit row counts.

Rows of ``csv_uploads`` with the same upload id are copies of one file and
are parsed once.  Kinds and profiles are grouped aggregations over the
exploded cells; each group is one column of one file, so every group is
bounded by the file's size.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.columns import DECIMAL_NUMBER_PATTERN
from pipewright.session import output_root, run_folder
from pipewright.sources import csv_text, registry
from pipewright.sources.tables import read_table, spread

log = logging.getLogger(__name__)

UPLOADS = "upload_id bigint, dataset_id bigint, received_at timestamp_ntz, file_name string, content string"
UPLOAD_KEYS = ["upload_id", "dataset_id", "received_at"]
BOOLEAN_TEXT = ["True", "False"]
# The date shapes a column may share, with the matching parse pattern.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
]


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_uploads", UPLOADS).select(*UPLOAD_KEYS, "file_name", "content")


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.parse_uploads(spread(_uploads(spark, data_dir)))


def load_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted file as header-named cells; rejected files are written with their
    first bad record number, and the accepted/rejected counts are logged."""
    parsed = parsed_uploads(spark, data_dir).cache()
    folder = run_folder(spark, "load_csv_uploads")
    out = csv_text.cells(parsed, ["upload_id"])
    out.write.parquet(f"{folder}/cells")
    rejected = parsed.where(F.col("bad_record").isNotNull()).select("upload_id", "bad_record")
    rejected.write.parquet(f"{folder}/rejected")
    counts = parsed.agg(F.count_if(F.col("bad_record").isNull()).alias("ok"),
                        F.count_if(F.col("bad_record").isNotNull()).alias("bad")).first()
    log.info("load_csv_uploads: %d accepted, %d rejected files", counts["ok"], counts["bad"])
    parsed.unpersist()
    return spark.read.parquet(f"{folder}/cells")


def _column_facts(parsed: DataFrame) -> DataFrame:
    """Per accepted file and header column: counts and the facts kind inference needs."""
    c = csv_text.cells(parsed, ["upload_id", "dataset_id", "received_at"], keep_empty=True)
    v = F.col("value")
    facts = [F.count(v).alias("n_values"),
             F.count_if(v.isNull() & F.col("record_no").isNotNull()).alias("null_count"),
             F.count_distinct(v).alias("n_distinct"),
             F.avg(F.length(v)).alias("mean_len"),
             F.count_if(v.isin(BOOLEAN_TEXT)).alias("n_bool"),
             F.count_if(v.rlike(DECIMAL_NUMBER_PATTERN)).alias("n_num")]
    for i, (shape, fmt) in enumerate(DATE_FORMATS):
        facts.append(F.count_if(v.rlike(shape) & F.try_to_timestamp(v, F.lit(fmt)).isNotNull())
                     .alias(f"n_date{i}"))
    return c.groupBy("upload_id", "dataset_id", "received_at", "column_no", "column_name").agg(*facts)


def _registered_kind() -> F.Column:
    n = F.col("n_values")
    is_date = F.lit(False)
    for i in range(len(DATE_FORMATS)):
        is_date = is_date | (F.col(f"n_date{i}") == n)
    return (F.when(n == 0, "text")
            .when(F.col("n_bool") == n, "boolean")
            .when(F.col("n_num") == n, "numerical")
            .when(is_date, "datetime")
            .when((F.col("n_distinct") / n < 0.5) & (F.col("mean_len") < 30), "categorical")
            .otherwise("text"))


def registry_path(spark: SparkSession, data_dir: str) -> str:
    """The registry of the uploads in ``data_dir``, in the shared output folder."""
    return f"{output_root(spark)}/dataset_registry/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def register_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column list, true record count and inferred kind of every column of every accepted
    upload.  A lasting registry keeps one record per dataset: its latest accepted upload that has a header."""
    parsed = parsed_uploads(spark, data_dir).cache()
    ok = parsed.where(F.col("bad_record").isNull()).select(
        "upload_id", F.size("records").cast("bigint").alias("n_records"),
        F.size("header").cast("int").alias("n_columns"))
    facts = _column_facts(parsed).join(ok, "upload_id")
    out = facts.select("upload_id", "dataset_id", "column_no", "column_name", "n_records", "n_columns",
                       "null_count", _registered_kind().alias("kind"), "received_at").cache()
    latest = (out.groupBy("dataset_id")
              .agg(F.max_by("upload_id", F.struct("received_at", "upload_id")).alias("upload_id")))
    records = (out.join(latest.select("upload_id"), "upload_id")
               .groupBy("dataset_id", "upload_id", "received_at", "n_records", "n_columns")
               .agg(F.array_sort(F.collect_list(F.struct("column_no", "column_name", "kind"))).alias("columns")))
    n = registry.upsert(records, registry_path(spark, data_dir))
    log.info("register_datasets: %d datasets new or replaced", n)
    result = out.drop("received_at")
    parsed.unpersist()
    return result


def dataset_summary_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, column count and record count of every registered dataset, from the registry.

    Uploads that arrived since the last registration are registered first.
    """
    register_datasets(spark, data_dir)
    return registry.read_registry(spark, registry_path(spark, data_dir)).select(
        "dataset_id", "upload_id", F.col("columns.column_name").alias("columns"), "n_columns", "n_records")


MERGED_NUMBERS = ["price", "area", "bedrooms", "bathrooms", "stories", "parking"]
MERGED_TEXTS = ["mainroad", "guestroom", "basement", "hotwaterheating", "airconditioning", "prefarea", "furnishingstatus"]


def number_in(cell: Column) -> Column:
    """A decimal number with white space around it ignored; any other text is null."""
    bare = F.regexp_replace(cell, r"(?U)^\s+|\s+$", "")
    return F.when(bare.rlike(DECIMAL_NUMBER_PATTERN), bare.try_cast("double"))


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of every dataset's current file as one typed listings table.

    A file is current when it is the latest accepted one with a header. Columns are taken by their exact
    header name, the first if repeated; one that a file lacks is null. Rejected files are
    written beside the table with their first bad record number, as are the counts of cells that are no numbers.
    """
    parsed = parsed_uploads(spark, data_dir).drop("content").cache()
    folder = run_folder(spark, "merge_uploads")
    parsed.where(F.col("bad_record").isNotNull()).select("upload_id", "dataset_id", "bad_record").write.parquet(f"{folder}/rejected")
    accepted = parsed.where(F.col("bad_record").isNull() & (F.size("header") > 0))
    current = accepted.groupBy("dataset_id").agg(F.max_by("upload_id", F.struct("received_at", "upload_id")).alias("upload_id"))
    records = accepted.join(current.select("upload_id"), "upload_id").select(
        "dataset_id", "upload_id", "header", F.posexplode("records").alias("at", "record"))

    def cell(name: str) -> Column:
        # Position 0, for a header without the name, becomes -1 and so null.
        return csv_text.missing_to_null(F.get("record", (F.array_position("header", F.lit(name)) - 1).cast("int")))

    texts = records.select("dataset_id", "upload_id", (F.col("at") + 1).cast("bigint").alias("record_no"),
                           *[cell(c).alias(c) for c in MERGED_NUMBERS + MERGED_TEXTS])
    texts.select(*["dataset_id", "upload_id", "record_no"], *[number_in(F.col(c)).alias(c) for c in MERGED_NUMBERS],
                 *MERGED_TEXTS).write.parquet(f"{folder}/listings")
    (texts.agg(*[F.count_if(F.col(c).isNotNull() & number_in(F.col(c)).isNull()).alias(c) for c in MERGED_NUMBERS])
     .write.parquet(f"{folder}/not_numbers"))
    parsed.unpersist()
    return spark.read.parquet(f"{folder}/listings")


def _r4(c: F.Column) -> F.Column:
    return F.round(c, 4)


def profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted upload and column: null count, kind and kind-specific statistics."""
    parsed = parsed_uploads(spark, data_dir)
    c = csv_text.cells(parsed, ["upload_id"], keep_empty=True)
    v = F.col("value")
    num = F.when(v.rlike(DECIMAL_NUMBER_PATTERN), v.try_cast("double"))
    stats = c.groupBy("upload_id", "column_no", "column_name").agg(
        F.count(v).alias("n_values"), F.count_if(v.isNull() & F.col("record_no").isNotNull()).alias("null_count"),
        F.count(num).alias("n_num"), F.avg(F.length(v)).alias("mean_len"),
        F.avg(num).alias("mean"), F.median(num).alias("median"), F.min(num).alias("min"),
        F.max(num).alias("max"), F.count_distinct(v).alias("unique_count"))
    tops = (c.where(v.isNotNull()).groupBy("upload_id", "column_no", "value").count()
            .groupBy("upload_id", "column_no")
            .agg(F.min_by("value", F.struct((-F.col("count")).alias("k"), F.col("value"))).alias("top_value")))
    kind = (F.when((F.col("n_num") == F.col("n_values")), "numerical")
            .when(F.col("mean_len") > 30, "text").otherwise("categorical"))
    numeric = kind == "numerical"
    out = stats.join(tops, ["upload_id", "column_no"], "left").withColumn("kind", kind)
    return out.select(
        "upload_id", "column_name", "null_count", "kind",
        F.when(numeric, _r4(F.col("mean"))).alias("mean"), F.when(numeric, _r4(F.col("median"))).alias("median"),
        F.when(numeric, _r4(F.col("min"))).alias("min"), F.when(numeric, _r4(F.col("max"))).alias("max"),
        F.when(~numeric, F.col("unique_count")).cast("bigint").alias("unique_count"),
        F.when(~numeric, F.col("top_value")).alias("top_value"))


def dataset_row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached row count (physical lines minus one) against the true record count of each
    dataset's uploaded files; written out, with wrong datasets flagged."""
    datasets = read_table(spark, data_dir, "datasets").select("dataset_id", "row_count")
    counted = csv_text.count_uploads(spread(_uploads(spark, data_dir)))
    content = F.col("content")
    lf = F.length(content) - F.length(F.regexp_replace(content, "\n", ""))
    physical = lf + F.when((F.length(content) > 0) & ~content.endswith("\n"), 1).otherwise(0) - 1
    per_file = counted.select(
        "dataset_id", "upload_id", physical.cast("bigint").alias("physical_lines_minus_one"),
        F.when(F.col("bad_record").isNull(), F.col("n_records")).alias("n_records"),
        F.col("bad_record").isNotNull().alias("rejected"))
    audit = (datasets.join(per_file, "dataset_id")
             .select("dataset_id", "upload_id", F.col("row_count").alias("cached_row_count"),
                     "physical_lines_minus_one", "n_records", "rejected",
                     (F.coalesce(F.col("row_count") == F.col("n_records"), F.lit(False)) & ~F.col("rejected"))
                     .alias("matches")))
    folder = run_folder(spark, "dataset_row_count_audit")
    audit.write.parquet(f"{folder}/audit")
    (spark.read.parquet(f"{folder}/audit").groupBy("dataset_id")
     .agg(F.bool_and("matches").alias("all_match")).where(~F.col("all_match"))
     .write.parquet(f"{folder}/flagged_datasets"))
    return spark.read.parquet(f"{folder}/audit")
