"""Row-level operators: selection, lenient casts, cleaning, assembly and paging.

All are narrow transformations (no shuffle) except paging, which is a bounded
top-k (``TakeOrderedAndProject``) over the sort keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewright.functions.columns import (DECIMAL_NUMBER_PATTERN, FLOATING_TYPES, col,
                                          field_type, finite_or_null, is_numeric_type,
                                          missing, non_finite)


def drop_null_target(df: DataFrame, target: str) -> tuple[DataFrame, dict[str, int]]:
    """Rows with a target, plus counts in, dropped and left; no rows left is an error."""
    if target not in df.columns:
        raise ValueError(f"target '{target}' is not a column; columns are {df.columns}")
    r = df.agg(F.count("*").alias("rows_in"), F.count_if(col(target).isNull()).alias("dropped")).collect()[0]
    counts = {"rows_in": r["rows_in"], "rows_dropped": r["dropped"],
              "rows_left": r["rows_in"] - r["dropped"]}
    if counts["rows_left"] == 0:
        raise ValueError(f"no rows have a value in target '{target}'")
    return df.where(col(target).isNotNull()), counts


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column or NaN in a floating column."""
    cond = F.lit(False)
    for f in df.schema.fields:
        cond = cond | missing(col(f.name), f.dataType)
    return df.where(~cond)


def to_numeric(c: Column) -> Column:
    """Lenient text-to-number cast: unparseable text becomes null, never an error.

    Accepts an optional sign, digits with an optional fraction and an optional
    exponent, after trimming spaces.
    """
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))


def assemble_features(df: DataFrame, names: list[str], output: str = "features") -> DataFrame:
    """Ordered ARRAY<DOUBLE> of the named numeric columns; non-finite values become null.

    A non-numeric column is refused with a message telling the user to encode it.
    """
    for n in names:
        if n not in df.columns:
            raise ValueError(f"column '{n}' does not exist; columns are {df.columns}")
        if not is_numeric_type(field_type(df, n)):
            raise ValueError(f"column '{n}' is not numeric ({field_type(df, n).simpleString()}); "
                             f"encode it first")
    elems = [finite_or_null(col(n), field_type(df, n)).cast("double") for n in names]
    return df.withColumn(output, F.array(*elems))


def from_matrix(df: DataFrame, array_col: str, size: int, names: list[str] | None = None) -> DataFrame:
    """Spread an array column into named DOUBLE columns, ``feat_i`` by default."""
    names = names or [f"feat_{i}" for i in range(size)]
    arr = col(array_col)
    return df.withColumns({n: F.try_element_at(arr, F.lit(i + 1)).cast("double")
                           for i, n in enumerate(names)})


def combine_splits(train: DataFrame, test: DataFrame, tag: str = "_split") -> DataFrame:
    """UNION ALL of the two parts with a 'train' / 'test' tag."""
    return (train.withColumn(tag, F.lit("train"))
            .unionByName(test.withColumn(tag, F.lit("test"))))


def clean_non_finite(df: DataFrame) -> DataFrame:
    """NaN and infinities become null in floating columns and inside floating arrays."""
    out = {}
    for f in df.schema.fields:
        dt = f.dataType
        if isinstance(dt, FLOATING_TYPES):
            out[f.name] = finite_or_null(col(f.name), dt)
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, FLOATING_TYPES):
            out[f.name] = F.transform(col(f.name), _finite_element(dt.elementType))
    return df.withColumns(out) if out else df


def _finite_element(et: T.DataType):
    def fn(x: Column) -> Column:
        return F.when(non_finite(x), F.lit(None).cast(et)).otherwise(x)
    return fn


KINDS = ("numerical", "categorical", "text", "datetime", "boolean")


def column_kind_of_type(dt: T.DataType) -> str | None:
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if is_numeric_type(dt):
        return "numerical"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "datetime"
    if isinstance(dt, T.StringType):
        return "categorical"
    return None


def select_features(df: DataFrame, kinds: list[str] | None = None, contains: str | None = None,
                    target: str | None = None, kind_of: dict[str, str] | None = None) -> list[str]:
    """Column names of the chosen kinds whose name contains ``contains`` (case ignored),
    in schema order, never the target.  ``kind_of`` overrides the type-derived kind."""
    needle = (contains or "").lower()
    out = []
    for f in df.schema.fields:
        kind = (kind_of or {}).get(f.name) or column_kind_of_type(f.dataType)
        if f.name == target or kind is None:
            continue
        if kinds and kind not in kinds:
            continue
        if needle and needle not in f.name.lower():
            continue
        out.append(f.name)
    return out


def _numbered_top(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their 1-based ``_pos``.

    The top-k itself is Spark's bounded ``TakeOrderedAndProject``; the at most
    ``n`` rows are then numbered by sorting them inside one aggregate, so no
    window spans a whole partition.
    """
    top = df.orderBy(*[col(k).asc() for k in order_by]).limit(n)
    packed = top.agg(F.sort_array(F.collect_list(F.struct(
        *[col(k).alias(f"_k{i}") for i, k in enumerate(order_by)],
        F.struct(*[col(c) for c in df.columns]).alias("_row")))).alias("_rows"))
    return (packed.select(F.posexplode("_rows").alias("_p", "_r"))
            .select((F.col("_p") + 1).alias("_pos"), "_r._row.*"))


def preview_page(df: DataFrame, order_by: list[str], page: int = 1, page_size: int = 50,
                 max_chars: int | None = None) -> DataFrame:
    """One 1-based page of rows in ``order_by`` order with ``row_no`` and ``total_rows``.

    The page is a bounded top-k of ``page * page_size`` rows, so the sort never
    gathers the whole table; long strings are cut to ``max_chars`` characters.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    numbered = _numbered_top(df, order_by, page * page_size)
    out = (numbered.where(F.col("_pos") > (page - 1) * page_size)
           .withColumn("row_no", F.col("_pos").cast("bigint")).drop("_pos"))
    if max_chars is not None:
        out = out.withColumns({f.name: F.substring(col(f.name), 1, max_chars)
                               for f in df.schema.fields if isinstance(f.dataType, T.StringType)})
    return out.withColumn("total_rows", F.lit(df.count()).cast("bigint"))


def chart_series(df: DataFrame, x: str, y: str, order_by: list[str], limit: int = 150) -> DataFrame:
    """Scatter points: the first ``limit`` rows in a stable order, x as number, bad y as 0."""
    numbered = _numbered_top(df.select(*dict.fromkeys([*order_by, x, y])), order_by, limit)
    return numbered.select(F.col("_pos").cast("int").alias("point"),
                           col(x).try_cast("double").alias("x"),
                           F.coalesce(col(y).try_cast("double"), F.lit(0.0)).alias("y"))
