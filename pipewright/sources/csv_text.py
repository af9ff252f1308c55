"""Parsing CSV files held as text cells.

Uploaded files arrive as one string per file.  Each file is parsed on the
executors by a vectorised (Arrow-batched) pandas UDF using Python's ``csv``
module: the first non-blank line is the header, comma separator, double-quote
quoting with doubled quotes as escape, quoted fields may hold commas and line
breaks (kept as written), LF or CRLF line ends, blank lines skipped, a
leading byte-order mark ignored.  A file whose records do not all have the
header's field count is rejected whole, with the first bad record number.
Everything after parsing (exploding cells, missing markers, profiling) is
plain Spark.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pipewright.functions.columns import MISSING_MARKERS
from pipewright.session import ship_library

PARSED = T.StructType([
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("bad_record", T.LongType()),
])


def csv_rows(text: str | None) -> Iterator[list[str]]:
    """The header and the records of one CSV file, one after the other."""
    text = (text or "").removeprefix("\ufeff")
    csv.field_size_limit(max(len(text), csv.field_size_limit()))  # a field may be as long as the file
    return filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True))


def count_csv_text(text: str | None) -> tuple[int, int | None]:
    """Number of records and first bad record number or None of one CSV file, without keeping its records."""
    rows, n, bad = csv_rows(text), 0, None
    width = len(next(rows, []))
    for n, row in enumerate(rows, 1):
        if bad is None and len(row) != width:
            bad = n
    return n, bad


def parse_csv_text(text: str | None) -> tuple[list[str], list[list[str]], int | None]:
    """(header, records, first bad record number or None) of one CSV file."""
    rows = list(csv_rows(text))
    if not rows:
        return [], [], None
    header, records = rows[0], rows[1:]
    bad = next((i + 1 for i, r in enumerate(records) if len(r) != len(header)), None)
    return header, records, bad


@pandas_udf(PARSED)
def parse_csv(content: pd.Series) -> pd.DataFrame:
    out = [parse_csv_text(t) for t in content]
    return pd.DataFrame({"header": [o[0] for o in out], "records": [o[1] for o in out],
                         "bad_record": pd.array([o[2] for o in out], dtype="Int64")})


@pandas_udf(T.StructType([T.StructField("n_records", T.LongType()), T.StructField("bad_record", T.LongType())]))
def count_csv(content: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_csv_text(t) for t in content], columns=["n_records", "bad_record"]).astype("Int64")


def missing_to_null(c: Column) -> Column:
    return F.when(c.isin(list(MISSING_MARKERS)), F.lit(None).cast("string")).otherwise(c)


def parse_uploads(uploads: DataFrame, key: str = "upload_id") -> DataFrame:
    """One row per distinct file: key columns plus ``header``, ``records``, ``bad_record``."""
    ship_library(uploads.sparkSession)
    return (uploads.dropDuplicates([key])
            .withColumn("_p", parse_csv(F.col("content")))
            .select("*", "_p.header", "_p.records", "_p.bad_record").drop("_p"))


def count_uploads(uploads: DataFrame, key: str = "upload_id") -> DataFrame:
    """One row per distinct file: key columns plus ``n_records`` and ``bad_record``."""
    ship_library(uploads.sparkSession)
    return uploads.dropDuplicates([key]).withColumn("_p", count_csv("content")).select("*", "_p.*").drop("_p")


def cells(parsed: DataFrame, keys: list[str], keep_empty: bool = False) -> DataFrame:
    """(keys..., record_no, column_no, column_name, value) for accepted files; markers -> null.

    With ``keep_empty`` a file with a header and no records gives one row per
    column, without a record number or a value.
    """
    ok = parsed.where(F.col("bad_record").isNull())
    explode = F.posexplode_outer if keep_empty else F.posexplode
    recs = ok.select(*keys, "header", explode("records").alias("_r", "_rec"))
    no_values = F.transform("header", lambda _: F.lit(None).cast("string"))
    return (recs.select(*keys, "header", (F.col("_r") + 1).cast("bigint").alias("record_no"),
                        F.posexplode(F.coalesce("_rec", no_values)).alias("_c", "_v"))
            .select(*keys, "record_no", (F.col("_c") + 1).cast("int").alias("column_no"),
                    F.element_at("header", F.col("_c") + 1).alias("column_name"),
                    missing_to_null(F.col("_v")).alias("value")))
