"""Reading the input tables.

Tables are Parquet files named ``<name>.parquet`` under a data folder.  The
reader is lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipewright.session import ship_library


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """One table; with ``schema``, its columns are declared instead of taken from the files."""
    ship_library(spark)
    return (spark.read.schema(schema) if schema else spark.read).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def load_dataset(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV file or folder with a header.

    Quoted fields may span lines; every missing marker (empty, NA, N/A, NaN,
    null, None and the rest of the usual list) becomes null before typing.
    With no schema, columns are typed from the data after the markers are
    removed: a column whose remaining text all parses as a number becomes
    DOUBLE, otherwise it stays STRING.
    """
    from pyspark.sql import functions as F

    from pipewright.functions.columns import DECIMAL_NUMBER_PATTERN, q
    from pipewright.sources.csv_text import missing_to_null
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    raw = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    if schema is not None:
        return raw
    cleaned = raw.select(*[missing_to_null(F.col(q(c))).alias(c) for c in raw.columns])
    checks = cleaned.agg(*[F.bool_and(F.col(q(c)).rlike(DECIMAL_NUMBER_PATTERN) | F.col(q(c)).isNull())
                           .alias(f"n{i}") for i, c in enumerate(cleaned.columns)]).first()
    return cleaned.select(*[(F.col(q(c)).try_cast("double") if checks[f"n{i}"] else F.col(q(c))).alias(c)
                            for i, c in enumerate(cleaned.columns)])


def place_by_content(df: DataFrame, *columns, partition_rows: int = 250_000) -> DataFrame:
    """The same partitions, in the same order, for the same rows on any cluster.

    Rows are placed by a hash of ``columns`` and sorted by them, and the number
    of partitions follows from the number of rows. Learners that draw or mix
    per partition so give the same model whatever the core count.
    """
    return df.repartition(max(8, -(-df.count() // partition_rows)), *columns).sortWithinPartitions(*columns)


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Repartition only when the scan yields fewer partitions than the cluster can run.

    CPU-heavy per-row work (tokenising long text, parsing files, per-document
    UDFs) on a table stored as one small file would otherwise run in one
    task.  Large inputs already split into many partitions are left alone, so
    no shuffle is added at scale.
    """
    want = minimum or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
