"""Delimited-text reading round trips; the rows are made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from panelrates.sources.readers import read_csv
from panelrates.sources.schemas import THREAT_COUNTS

ROWS = [
    (1, "Alfa, North", 2004, "Threatened taxa: Plants (count)", 6, 'revised, "late"', "register", datetime(2005, 6, 1, 12)),
    (2, "Bravo", 2022, None, None, None, "register", datetime(2023, 6, 1, 12)),
    (3, "", 2010, "Fungi", -1, "x" * 3000, "register", datetime(2011, 6, 1, 12)),
]


def _write(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="panelrates-csv-")
    (
        spark.createDataFrame(rows, THREAT_COUNTS)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(f"{folder}/counts")
    )
    return f"{folder}/counts"


def test_text_round_trip_with_and_without_multi_line(spark):
    path = _write(spark, ROWS)
    for multi_line in (True, False):
        got = sorted(tuple(r) for r in read_csv(spark, path, THREAT_COUNTS, multi_line=multi_line).collect())
        assert got == sorted(ROWS)


def test_fields_with_line_breaks_need_multi_line(spark):
    rows = ROWS + [(4, "Delta", 2015, "Fungi", 2, "first line\nsecond line", "register", datetime(2016, 6, 1, 12))]
    path = _write(spark, rows)
    got = sorted(tuple(r) for r in read_csv(spark, path, THREAT_COUNTS).collect())
    assert got == sorted(rows)


def _lines(*lines) -> str:
    folder = tempfile.mkdtemp(prefix="panelrates-csv-")
    for part in range(2):
        with open(f"{folder}/part-{part}.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
    return folder


def test_a_quoted_missing_marker_is_text(spark):
    path = _lines('"code","name"', '1,"NA"', '2,NA', '3,"a,NA,b"', '4,"a,""NA"",b"', '5,""', '6,"\ue000NA"', 'NA,"NA "')
    names = {r.code: r.name for r in read_csv(spark, path, "code bigint, name string", multi_line=False).collect()}
    assert names == {1: "NA", 2: None, 3: "a,NA,b", 4: 'a,"NA",b', 5: "", 6: "\ue000NA", None: "NA "}


def test_types_follow_from_all_values(spark):
    path = _lines(
        '"whole","number","text","time","none","mixed"',
        '1,1,"1",2016-09-26 07:38:44.046505,NA,5',
        'NA,-2.5e3,"NA",2016-09-26 07:38:44.000000,NA,6',
        '99999999999,3,"",2017-01-01 00:00:00.000000,NA,six',
    )
    got = read_csv(spark, path, multi_line=False)
    assert [t for _, t in got.dtypes] == ["bigint", "double", "string", "string", "string", "string"]
    rows = [tuple(r) for r in got.distinct().orderBy("mixed").collect()]
    assert rows == [
        (1, 1.0, "1", "2016-09-26 07:38:44.046505", None, "5"),
        (None, -2500.0, "NA", "2016-09-26 07:38:44.000000", None, "6"),
        (99999999999, 3.0, "", "2017-01-01 00:00:00.000000", None, "six"),
    ]
    assert got.count() == 6


def test_another_header_is_an_error(spark):
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, _lines('"a","b"', '1,2'), "x int, y int", multi_line=False)


def test_only_the_first_line_of_a_file_is_its_header(spark):
    path = _lines('"code","name"', '"code","name"', "code,name", "", ' a\\"b,"x ""y"""', "#c,d")
    got = sorted(tuple(r) for r in read_csv(spark, path, "code string, name string", multi_line=False).collect())
    assert got == sorted([("code", "name"), ("code", "name"), (' a\\"b', 'x "y"'), ("#c", "d")] * 2)
