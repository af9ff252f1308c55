import csv
import io
import json

from pipewright.jobs import graphs, uploads
from pipewright.plans.graphs import validate_graph
from pipewright.sources import csv_text


def test_csv_parsing_edge_cases(spark):
    # made-up files for the test: BOM, CRLF, quoted comma, doubled quote, line break in a field,
    # blank lines, missing markers, and one file with a surplus field
    good = '\ufeffa, b (%),c\r\n1,"x, y",NA\r\n\r\n2,"say ""hi""","line\nbreak"\r\n3,,-nan'
    bad = "a,b\n1,2\n3,4,5\n6,7"
    df = spark.createDataFrame([(1, 10, good), (1, 10, good), (2, 20, bad)],
                               "upload_id long, dataset_id long, content string")
    parsed = csv_text.parse_uploads(df)
    cells = {(r.record_no, r.column_no): (r.column_name, r.value)
             for r in csv_text.cells(parsed, ["upload_id"]).collect()}
    assert cells[(1, 2)] == (" b (%)", "x, y") and cells[(1, 3)] == ("c", None)
    assert cells[(2, 2)][1] == 'say "hi"' and cells[(2, 3)][1] == "line\nbreak"
    assert cells[(3, 2)] == (" b (%)", None) and cells[(3, 3)][1] is None
    assert len(cells) == 9
    rej = {r.upload_id: r.bad_record for r in parsed.collect()}
    assert rej == {1: None, 2: 2}


def test_parsed_counts_match_python_csv(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/csv_uploads.parquet").dropDuplicates(["upload_id"]).collect()
    audit = {r.upload_id: r for r in uploads.dataset_row_count_audit(spark, odd_dir).collect()}
    for r in raw:
        text = r.content[1:] if r.content.startswith("\ufeff") else r.content
        rows = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
        ok = all(len(x) == len(rows[0]) for x in rows[1:])
        a = audit[r.upload_id]
        assert a.rejected == (not ok)
        if ok:
            assert a.n_records == len(rows) - 1
            assert a.n_records <= a.physical_lines_minus_one


def test_register_and_profile_kinds(spark, odd_dir):
    reg = uploads.register_datasets(spark, odd_dir)
    kinds = {r.kind for r in reg.collect()}
    assert kinds <= {"text", "boolean", "numerical", "datetime", "categorical"}
    assert "numerical" in kinds
    prof = uploads.profile_uploads(spark, odd_dir).collect()
    for r in prof:
        if r.kind == "numerical" and r.mean is not None:
            assert r.min <= r.median <= r.max and r.unique_count is None
        if r.kind != "numerical":
            assert r.mean is None


def test_graph_checks():
    ok = {"nodes": [{"id": "a"}, {"id": "b"}, {"id": "c"}],
          "edges": [{"source": "a", "target": "c"}, {"source": "b", "target": "c"},
                    {"source": "a", "target": "c"}]}
    assert validate_graph(json.dumps(ok)) == (True, None, ["a", "b", "c"])
    cyc = {"nodes": [{"id": 1}, {"id": 2}], "edges": [{"source": 1, "target": 2}, {"source": "2", "target": "1"}]}
    assert validate_graph(json.dumps(cyc))[1] == "cycle"
    assert validate_graph('{"nodes": [')[1] == "bad_json"
    assert validate_graph("[1, 2]")[1] == "bad_json"
    assert validate_graph('{"nodes": [{"x": 1}]}')[1] == "malformed_node"
    assert validate_graph('{"nodes": [{"id": 1}, {"id": "1"}]}')[1] == "duplicate_node"
    assert validate_graph('{"nodes": [{"id": 1}], "edges": [{"source": 1}]}')[1] == "malformed_edge"
    assert validate_graph('{"nodes": [{"id": 1}], "edges": [{"source": 2, "target": 1}]}')[1] == "missing_source"
    assert validate_graph('{"nodes": [{"id": 1}], "edges": [{"source": 1, "target": 2}]}')[1] == "missing_target"
    assert validate_graph('{"nodes": [{"id": 1}], "edges": [{"source": 1, "target": 1}]}')[1] == "self_loop"
    assert validate_graph("{}") == (True, None, [])


def test_validate_saved_graphs_job(spark, odd_dir):
    out = graphs.validate_saved_graphs(spark, odd_dir)
    rows = out.collect()
    assert len(rows) == out.select("graph_id", "version").distinct().count()
    assert any(r.valid for r in rows) and any(not r.valid for r in rows)
    assert all((r.reason is None) == r.valid for r in rows)


def test_very_long_field_is_parsed():
    from pipewright.sources.csv_text import parse_csv_text
    assert parse_csv_text("a,b\n1," + "x" * 200_000) == (["a", "b"], [["1", "x" * 200_000]], None)


def test_file_without_records_keeps_its_columns(spark, tmp_path):
    # made-up files for the test: one with a header only, one with a record
    rows = [(1, 10, "a.csv", "x,y\n"), (2, 20, "b.csv", "z\n5\n")]
    (spark.createDataFrame(rows, "upload_id long, dataset_id long, file_name string, content string")
     .selectExpr("*", "TIMESTAMP '2026-01-01 00:00:00' AS received_at").write.parquet(f"{tmp_path}/csv_uploads.parquet"))
    found = {(r.upload_id, r.column_name): (r.n_records, r.null_count, r.kind)
             for r in uploads.register_datasets(spark, str(tmp_path)).collect()}
    assert found == {(1, "x"): (0, 0, "text"), (1, "y"): (0, 0, "text"), (2, "z"): (1, 0, "numerical")}
    assert {(r.upload_id, r.column_name, r.null_count) for r in uploads.profile_uploads(spark, str(tmp_path)).collect()} == {
        (1, "x", 0), (1, "y", 0), (2, "z", 0)}


def test_counts_equal_those_of_parsed_files():
    from pipewright.sources.csv_text import count_csv_text, parse_csv_text
    for text in (None, "", "\n\n", "a,b\n1,2\n\n3\n4,5,6\n", '﻿a\r\n"x\ny"\r\n', "a,b\n1,2\n3,4"):
        _, records, bad = parse_csv_text(text)
        assert count_csv_text(text) == (len(records), bad)
