"""Column-expression helpers shared by every operator.

All of these are JVM-side expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)

# Text that the loader reads as a missing cell (the pandas default list).
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-nan", "-NaN", "null", "NULL",
                   "None", "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN",
                   "-1.#IND", "-1.#QNAN")

# A decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def q(name: str) -> str:
    """Backtick-quote a column name so spaces, dots and '%' are safe."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES) and not isinstance(dt, T.BooleanType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def non_finite(c: Column) -> Column:
    """True for NaN and +/-Infinity (false for null)."""
    return F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def finite_or_null(c: Column, dt: T.DataType) -> Column:
    """The value, or null where a floating value is NaN or infinite."""
    if isinstance(dt, FLOATING_TYPES):
        return F.when(non_finite(c), F.lit(None).cast(dt)).otherwise(c)
    return c


def finite_double(df: DataFrame, name: str) -> Column:
    """Column ``name`` as DOUBLE with NaN and infinities turned into null."""
    dt = field_type(df, name)
    return finite_or_null(col(name), dt).cast("double")


def missing(c: Column, dt: T.DataType) -> Column:
    """Null, or NaN in a floating column."""
    if isinstance(dt, FLOATING_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def category_text(c: Column) -> Column:
    """A category as text; null becomes its own category 'nan'."""
    return F.coalesce(c.cast("string"), F.lit("nan"))


def sort_categories(values: list[str]) -> list[str]:
    """Sorted by code point, with the null category 'nan' last."""
    return sorted((v for v in values if v != "nan")) + (["nan"] if "nan" in values else [])


def map_literal(mapping: dict, value_type: str) -> Column:
    """A literal MAP column built from a small, fitted dictionary."""
    if not mapping:
        return F.lit(None).cast(f"map<string,{value_type}>")
    parts = []
    for key, value in mapping.items():
        parts.append(F.lit(key))
        parts.append(F.lit(value).cast(value_type))
    return F.create_map(*parts)


def unique_names(names: list[str]) -> list[str]:
    """Make names unique under Spark's case-insensitive resolution with a stable suffix."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        key = name.lower()
        if key in seen:
            seen[key] += 1
            candidate = f"{name}__{seen[key]}"
            while candidate.lower() in seen:
                seen[key] += 1
                candidate = f"{name}__{seen[key]}"
            seen[candidate.lower()] = 1
            out.append(candidate)
        else:
            seen[key] = 1
            out.append(name)
    return out
