"""Sources and sinks by round trip, and graph, tree and alert helpers against brute force."""

from __future__ import annotations

import datetime as dt
import glob
import io
import json
import os
import random
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelens.operators import graph
from farelens.operators.nested import expand_nested, json_fields
from farelens.session import local_path, scratch_path
from farelens.sources import exports, files, workbooks


def test_workbook_export_round_trip(spark):
    rows = [("Ha Noi", 1, dt.datetime(2024, 1, 2, 3, 4, 5), "a<b&c"), ("Ha Noi", 2, None, None),
            (None, 3, dt.datetime(2024, 5, 6), "x"), ("Đà Nẵng", 4, dt.datetime(2024, 2, 1), "ủ")]
    df = spark.createDataFrame(rows, "region string, n int, ts timestamp, note string")
    manifest = {r.region: r for r in workbooks.export_workbooks(df, "region", scratch_path(spark, "wb")).collect()}
    assert sum(r.row_count for r in manifest.values()) == 4 and set(manifest) == {"Ha Noi", None, "Đà Nẵng"}
    with open(manifest["Ha Noi"].file_path, "rb") as fh:
        sheet = workbooks.read_workbook_rows(fh.read())
    assert sheet[0] == ["region", "n", "ts", "note"]
    assert sheet[1][:3] == ["Ha Noi", "1", "2024-01-02 03:04:05.000000"] and sheet[1][3] == "a<b&c"
    back = workbooks.read_workbooks(spark, manifest["Đà Nẵng"].file_path).collect()
    assert back[0]["note"] == "ủ" and back[0]["n"] == "4"


def test_json_records_round_trip(spark, sf):
    from farelens.sources import tables
    events = tables.app_events(spark, sf)
    records = exports.json_records(events)
    parsed = records.select(F.from_json("record", events.schema).alias("r")).select("r.*")
    assert parsed.exceptAll(events).count() == 0 and events.exceptAll(parsed).count() == 0
    first = json.loads(records.first().record)
    assert list(first) == events.columns and first["event_ts"].endswith("Z")
    assert any(v is None for v in first.values())


def test_csv_reader_null_markers_and_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("Name,Age,City\n  Ana,31,Hue\nBo,n/a,NULL\nCi,x,Vinh\n")
    df = files.read_csv(spark, folder, null_values=["NULL", "n/a"], types={"Age": "int"})
    got = sorted((r.Name, r.Age, r.City) for r in df.collect())
    assert got == [("Ana", 31, "Hue"), ("Bo", None, None), ("Ci", None, "Vinh")]


def test_parquet_zip_reader(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    parts = [pd.DataFrame({"a": [1, 2], "b": ["x", "y"]}), pd.DataFrame({"a": [3], "b": ["z"]})]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for i, p in enumerate(parts):
            out = io.BytesIO()
            p.to_parquet(out)
            z.writestr(f"part{i}.parquet", out.getvalue())
    path = os.path.join(folder, "data.zip")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    df = files.read_parquet(spark, [path], columns=["a"])
    assert sorted(r.a for r in df.collect()) == [1, 2, 3] and df.columns == ["a"]
    with pytest.raises(ValueError):
        files.read_parquet(spark, [path, os.path.join(folder, "x.parquet")])


def test_safe_csv_written_with_escaped_header(spark):
    # Made-up contact values for the test.
    df = spark.createDataFrame([("=1+1", "+84 55"), ("Ann", "-10")], "`=name` string, phone string")
    path = scratch_path(spark, "safe")
    exports.export_safe_csv(df, ["=name", "phone"], path)
    text = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(local_path(path), "*.csv"))))
    assert text.splitlines()[0] == "'=name,phone"
    assert "'=1+1" in text and "'+84 55" in text and ",-10" in text


def test_json_fields_and_nested_expansion(spark):
    df = spark.createDataFrame([(1, '{"screen":"home","ab":1}'), (2, '{"screen":'), (3, '[1,2]'), (4, None)],
                               "id int, props string")
    got = {r.id: (r.p_screen, r.p_ab) for r in json_fields(df, "props", ["screen", "ab"], "p_").collect()}
    assert got == {1: ("home", "1"), 2: (None, None), 3: (None, None), 4: (None, None)}
    nested = spark.createDataFrame([(1, {"a": 1, "b": [10, 20]})], "id int, s struct<a:int, b:array<int>>")
    out = expand_nested(nested)
    assert sorted(out.columns) == sorted(["id", "s.a", "s.b", "s.b.pos"])
    assert sorted(r["s.b"] for r in out.collect()) == [10, 20]


def _peel(edges):
    edges = set(edges)
    while True:
        srcs, dsts = {s for s, _ in edges}, {t for _, t in edges}
        keep = {(s, t) for s, t in edges if s in dsts and s in srcs and t in srcs and t in dsts}
        if keep == edges:
            return keep
        edges = keep


def test_find_cycles_against_peeling(spark):
    rnd = random.Random(4)
    for _ in range(3):
        nodes = [f"n{i}" for i in range(8)]
        edges = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(10)}
        df = spark.createDataFrame([(s, t, 1) for s, t in edges], "source string, target string, weight long")
        got = {(r.source, r.target) for r in graph.find_cycles(df).collect()}
        assert got == _peel(edges)
    dag = spark.createDataFrame([("a", "b", 1), ("b", "c", 2)], "source string, target string, weight long")
    assert graph.find_cycles(dag).count() == 0


def test_chord_and_node_weights(spark):
    e = spark.createDataFrame([("a", "b", 3), ("b", "b", 2), ("c", "a", 0)], "source string, target string, weight long")
    chord = {(r.source, r.target): r.weight for r in graph.chord_matrix(e).collect()}
    assert len(chord) == 9 and chord[("a", "b")] == 3 and chord[("b", "a")] == 0
    w = {r.node: (r.in_weight, r.out_weight, r.weight) for r in graph.node_weights(e).collect()}
    assert w == {"a": (0, 3, 3), "b": (5, 2, 7)}


def test_expand_tree_depth_path_and_cycle(spark):
    nodes = spark.createDataFrame([(1, None, "root"), (2, 1, "x"), (3, 2, "y"), (4, 9, "orphan")],
                                  "id long, parent long, name string")
    got = {r.id: (r.depth, r.path) for r in graph.expand_tree(spark, nodes, "id", "parent", "name", 1).collect()}
    assert got == {1: (0, ["root"]), 2: (1, ["root", "x"]), 3: (2, ["root", "x", "y"])}
    cyclic = spark.createDataFrame([(1, None, "r"), (2, 1, "a"), (3, 2, "b"), (2, 3, "a")],
                                   "id long, parent long, name string")
    assert graph.expand_tree(spark, cyclic, "id", "parent", "name", 1).count() == 3


def test_csv_reader_moved_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-moved-")
    with open(os.path.join(folder, "u.csv"), "w") as fh:
        fh.write("exported 2024-01-01\nsecond preamble line\nName;Age;City\nAn;31;Hue\nBo;;Vinh\n")
    df = files.read_csv(spark, folder, delimiter=";", skip_rows=2, types={"Age": "int"})
    assert sorted((r.Name, r.Age, r.City) for r in df.collect()) == [("An", 31, "Hue"), ("Bo", None, "Vinh")]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    """Two made-up extracts with columns in another order, one column each that the other lacks."""
    (tmp_path / "a.csv").write_text("report\nname,id,extra\nAn,1,x\n")
    (tmp_path / "b.csv").write_text("report\nid,name,note\n2,Binh,y\n")
    rows = files.read_csv(spark, str(tmp_path), skip_rows=1).select("id", "name", "extra", "note").collect()
    assert sorted(map(tuple, rows)) == [("1", "An", "x", None), ("2", "Binh", None, "y")]


def test_header_labels():
    assert workbooks.header_labels(["id", "Total", None, "Total"]) == ["id", "Total1", "column_2", "Total3"]


def test_nested_values_of_any_number_are_expanded(spark):
    row = {f"a{i}": [i, i + 1] for i in range(7)}
    df = spark.createDataFrame([row], ", ".join(f"a{i} array<int>" for i in range(7)))
    assert expand_nested(df).count() == 2 ** 7


def test_deep_and_cyclic_trees(spark):
    edges = [(0, None, "0"), *[(i, i - 1, str(i)) for i in range(1, 106)], (500, 501, "a"), (501, 500, "b")]
    nodes = spark.createDataFrame(edges, "id long, parent long, label string")
    assert graph.expand_tree(spark, nodes, "id", "parent", "label", 0).agg({"depth": "max"}).first()[0] == 105
    assert graph.expand_tree(spark, nodes, "id", "parent", "label", 500).count() == 2


def test_csv_files_with_other_column_orders(spark, tmp_path):
    folder = tmp_path / "daily files"
    folder.mkdir()
    for name, text in {"a 1.csv": "id,name\n1,ann\n2,ben\n", "b.csv": "name,id\nbob,3\n", "c.csv": "id,name\n4,cy\n", "d.csv": "note,id\nlate,5\n"}.items():
        (folder / name).write_text(text)
    got = files.read_csv(spark, str(folder), types={"id": "int"})
    assert sorted((r.id, r.name, r.note) for r in got.collect()) == [(1, "ann", None), (2, "ben", None), (3, "bob", None), (4, "cy", None), (5, None, "late")]
    assert files.read_csv(spark, str(folder / "b.csv")).columns == ["name", "id"]


def test_workbook_rows_left_out_above_the_header(spark, tmp_path):
    """A made-up sheet whose empty second row isn't in the file."""
    book = workbooks.WorkbookWriter(str(tmp_path / "x.xlsx"), ["Title"])
    book.sheet_rows += 1
    book.write(pd.DataFrame([["id", "name"], [1, "ann"], [None, ""], [3, "x"]], dtype=object))
    book.close()
    got = workbooks.read_workbooks(spark, str(tmp_path / "x.xlsx"), header_row=2, columns=["name", "id", "none"], types={"id": "int"}, max_rows=2)
    assert [tuple(r)[:3] for r in got.collect()] == [("ann", 1, None), (None, None, None)]
    assert workbooks.read_workbooks(spark, str(tmp_path / "x.xlsx"), header_row=2).columns == ["id", "name", "source_file"]


def test_workbook_cells_of_every_kind(tmp_path):
    """A made-up sheet with shared and formatted text, empty cells, gaps and a column far to the right."""
    book = workbooks.WorkbookWriter(str(tmp_path / "x.xlsx"), ["Title"])
    book.part.write(b'<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><r><t>a </t></r><r><t>b</t></r></is></c><c r="D2"><v/></c></row>'
                    b'<row r="3"><c r="B3" t="s"/><c r="E3"><v>1.50</v></c><c r="AB3" t="b"><v>1</v></c></row><row r="4"/>')
    book.close()
    with zipfile.ZipFile(tmp_path / "x.xlsx", "a") as z:
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>no</t></si><si><t>yes</t></si></sst>')
    rows = workbooks._sheet_rows((tmp_path / "x.xlsx").read_bytes(), None, 0)
    assert rows == [["Title"], ["yes", None, "a b", None], [None, None, None, None, "1.50", *[None] * 22, "1"], []]
    assert [workbooks._col_index(workbooks._col_letter(i)) for i in (0, 25, 26, 701, 702, 16383)] == [0, 25, 26, 701, 702, 16383]
