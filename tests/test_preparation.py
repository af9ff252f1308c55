import pytest

from pipewright.jobs import preparation as prep
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (prep.drop_null_target, prep.NULL_TARGET_COUNTS_SQL),
    (prep.drop_missing_rows, prep.COMPLETE_ROWS_SQL),
    (prep.to_numeric_lenient, prep.LENIENT_YEAR_SQL),
    (prep.assemble_features, prep.ASSEMBLED_FEATURES_SQL),
    (prep.from_matrix, prep.EMBEDDING_COLUMNS_SQL),
    (prep.combine_splits, prep.COMBINED_SPLITS_SQL),
    (prep.clean_non_finite, prep.FINITE_VALUES_SQL),
    (prep.select_features, prep.ROOM_COLUMNS_SQL),
    (prep.preview_page, prep.PREVIEW_PAGE_SQL),
    (prep.chart_series, prep.CHART_POINTS_SQL),
])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_assemble_refuses_text(spark, odd_dir):
    from pipewright.operators.rows import assemble_features
    from pipewright.sources.tables import listings
    with pytest.raises(ValueError, match="mainroad.*encode it first"):
        assemble_features(listings(spark, odd_dir), ["area", "mainroad"])


def test_lenient_cast_examples(spark):
    from pyspark.sql import functions as F
    from pipewright.operators.rows import to_numeric
    raw = ["2001.0", " 1994", "NA", "unknown", "19 87", "c.1950", "", None, "-1e3", "NaN", "Infinity"]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r[0] for r in df.select(to_numeric(F.col("s"))).collect()]
    assert got == [2001.0, 1994.0, None, None, None, None, None, None, -1000.0, None, None]


def test_drop_null_target_fails_when_nothing_left(spark):
    from pipewright.operators.rows import drop_null_target
    df = spark.createDataFrame([(1, None), (2, None)], "k int, price bigint")
    with pytest.raises(ValueError):
        drop_null_target(df, "price")
    with pytest.raises(ValueError, match="columns are"):
        drop_null_target(df, "nope")


def test_load_dataset_reads_csv_with_markers(spark, tmp_path):
    from pipewright.sources.tables import load_dataset
    # made-up file for the test: a quoted line break, a quoted comma and missing markers
    path = tmp_path / "houses.csv"
    path.write_text('price,area,note\n100,NA,"two\nlines"\nN/A,2.5,"a, b"\n300,#N/A,None\n', encoding="utf-8")
    df = load_dataset(spark, str(path))
    assert dict(df.dtypes) == {"price": "double", "area": "double", "note": "string"}
    rows = sorted(df.collect(), key=lambda r: (r.price is None, r.price or 0))
    assert [tuple(r) for r in rows] == [(100.0, None, "two\nlines"), (300.0, None, None), (None, 2.5, "a, b")]
