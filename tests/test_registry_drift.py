import csv
import io
import re

from pipewright.functions.columns import MISSING_MARKERS
from pipewright.jobs import drift, uploads
from pipewright.sources import registry
from tests.conftest import assert_same_rows

UPLOADS = "upload_id long, dataset_id long, received_at string, file_name string, content string"
# Files made up for the test.
FILES = [(1, 10, "2026-01-01 00:00:00", "a", "price, area,area\n 1.5e3\u00a0,9,7\nabc,8,NA\n"),
         (2, 10, "2026-01-02 00:00:00", "b", "price\n1,2\n"),
         (3, 20, "2026-01-01 00:00:00", "c", "mainroad,x\n"), (4, 20, "2026-01-01 00:00:00", "d", "\ufeffmainroad\r\n yes \r\n"),
         (5, 30, "2026-01-01 00:00:00", "e", "a,b\n1\n")]


def write_uploads(spark, path, rows):
    (spark.createDataFrame(rows, UPLOADS).selectExpr("upload_id", "dataset_id", "CAST(received_at AS timestamp_ntz) AS received_at", "file_name", "content")
     .write.mode("append").parquet(f"{path}/csv_uploads.parquet"))


def test_registry_keeps_the_latest_accepted_upload(spark, tmp_path):
    write_uploads(spark, tmp_path, FILES + FILES[:1])
    summary = lambda: {r.dataset_id: (r.upload_id, r.columns, r.n_columns, r.n_records) for r in uploads.dataset_summary_by_upload(spark, str(tmp_path)).collect()}
    expected = {10: (1, ["price", " area", "area"], 3, 2), 20: (4, ["mainroad"], 1, 1)}
    assert summary() == expected
    path = uploads.registry_path(spark, str(tmp_path))
    n = spark.read.parquet(path).count()
    assert summary() == expected and spark.read.parquet(path).count() == n == 2
    write_uploads(spark, tmp_path, [(6, 10, "2026-01-03 00:00:00", "f", "z\n")])
    assert summary() == {**expected, 10: (6, ["z"], 1, 0)}
    assert registry.read_registry(spark, f"{tmp_path}/none").collect() == []


def test_merged_uploads_are_typed(spark, tmp_path):
    write_uploads(spark, tmp_path, FILES)
    rows = {(r.dataset_id, r.record_no): r for r in uploads.merge_uploads(spark, str(tmp_path)).collect()}
    assert {k: (r.upload_id, r.price, r.area, r.mainroad) for k, r in rows.items()} == {
        (10, 1): (1, 1500.0, 7.0, None), (10, 2): (1, None, None, None), (20, 1): (4, None, None, " yes ")}


def test_merged_uploads_match_plain_parsing(spark, odd_dir):
    current = {}
    for r in spark.read.parquet(f"{odd_dir}/csv_uploads.parquet").dropDuplicates(["upload_id"]).collect():
        rows = [x for x in csv.reader(io.StringIO((r.content or "").removeprefix("\ufeff"), newline="")) if x]
        if rows and all(len(x) == len(rows[0]) for x in rows):
            current[r.dataset_id] = max(current.get(r.dataset_id, (r.received_at, -1, [])), (r.received_at, r.upload_id, rows))
    expected = {}
    for dataset, (_, upload, (header, *records)) in current.items():
        for n, record in enumerate(records, 1):
            cell = lambda c: None if c not in header or record[header.index(c)] in MISSING_MARKERS else record[header.index(c)]
            number = lambda t: float(t) if t and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t.strip()) else None
            expected[dataset, n] = (upload, *[number(cell(c)) for c in uploads.MERGED_NUMBERS], *[cell(c) for c in uploads.MERGED_TEXTS])
    got = uploads.merge_uploads(spark, odd_dir).collect()
    assert {(r.dataset_id, r.record_no): (r.upload_id, *r[3:]) for r in got} == expected and len(got) == len(expected) > 0


def test_drift_matches_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(drift.request_drift(spark, folder), folder, drift.REQUEST_DRIFT_SQL, ("listings", "predict_requests"))


def test_drift_of_known_distributions(spark):
    side = lambda rows: spark.createDataFrame(rows, "x double, c string")
    run = lambda a, b: {r.feature: tuple(r)[2:] for r in drift.compare_distributions(side(a), side(b), ["x"], ["c"]).collect()}
    rows = [(1.0, "a"), (2.0, "b"), (2.0, "A"), (None, None)]
    assert run(rows, rows) == {"x": (0.25, 0.25, 0.0), "c": (0.25, 0.25, 0.0)}
    assert run(rows, [(3.0, "a ")]) == {"x": (0.25, 0.0, 1.0), "c": (0.25, 0.0, 1.0)}
    assert run(rows, [(None, None)]) == {"x": (0.25, 1.0, None), "c": (0.25, 1.0, None)}
    assert run(rows, []) == {"x": (0.25, None, None), "c": (0.25, None, None)}
    assert run([], []) == {"x": (None, None, None), "c": (None, None, None)}
