"""Loading CSV files from a list of sources; all files are made up for the test."""

from __future__ import annotations

import pytest

from lakeshore.plans.ingest import Source, file_contents, load_sources, raw_table

ODD_TEXT = ' two\r\nlines, "quoted" \\ and é '


def csv_text(*rows):
    return "".join(",".join('"' + field.replace('"', '""') + '"' if field else "" for field in row) + "\n" for row in rows)


@pytest.fixture
def sources(tmp_path):
    contents = {
        "first.csv": csv_text(("id", "note"), ("1", ODD_TEXT), ("2", "")),
        "other order.csv": csv_text(("note", "id", "more"), ("plain", "3", "x")),
        "first again.csv": csv_text(("id", "note"), ("9", "changed")),
        "empty.csv": csv_text(("id", "note")),
        "traffic.csv": csv_text(("speed",), ("50",), ("50",)),
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text, newline="")
    listed = [("first.csv", "first.csv", "notes"), ("other order.csv", "b.csv", "notes"), ("first again.csv", "first.csv", "notes"), ("empty.csv", "e.csv", "notes"), ("traffic.csv", "first.csv", "traffic")]
    return [Source(str(tmp_path / path), name, target, "made up") for path, name, target in listed]


def test_each_name_loads_once_with_its_text_intact(spark, sources, tmp_path):
    root = str(tmp_path / "raw")
    loaded = {(r["target_table"], r["source_file"]): r["rows"] for r in load_sources(spark, sources, root).collect()}
    assert loaded == {("notes", "first.csv"): 2, ("notes", "b.csv"): 1, ("notes", "e.csv"): 0, ("traffic", "first.csv"): 2}
    rows = {r["id"]: (r["note"], r["more"], r["source_file"], r["source_system"]) for r in raw_table(spark, root, "notes").collect()}
    assert rows == {"1": (ODD_TEXT, None, "first.csv", "made up"), "2": (None, None, "first.csv", "made up"), "3": ("plain", "x", "b.csv", "made up")}
    contents = {r["source_file"]: (r["rows"], r["filled"], r["characters"]) for r in file_contents(raw_table(spark, root, "notes")).collect()}
    assert contents == {"first.csv": (2, 3, 2 + len(ODD_TEXT)), "b.csv": (1, 3, 7)}


def test_loading_the_list_again_adds_nothing(spark, sources, tmp_path):
    root = str(tmp_path / "raw")
    load_sources(spark, sources, root)
    again = load_sources(spark, sources, root).collect()
    assert [(r["source_file"], r["rows"]) for r in again] == [("e.csv", 0)]
    assert raw_table(spark, root, "notes").count() == 3
