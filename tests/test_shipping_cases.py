"""Hand-worked shipping cases: cleaning, first rows, outer matches, deviation."""

from __future__ import annotations

import datetime as dt
import os

from lakelayer.functions.scalars import days_between
from lakelayer.operators.profiling import describe
from lakelayer.schemas import SHIP_CARGO, SHIP_HEADER
from lakelayer.sources.files import read_csv, write_csv


def test_csv_reader_handles_index_na_quotes_and_newlines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "in.csv")
    with open(path, "w") as f:
        f.write(',name,note\n0,NA,"say ""hi"""\n1,b,"two\nlines"\n')
    from lakelayer.operators.columns import drop_index_column
    rows = drop_index_column(read_csv(spark, path)).orderBy("note").collect()
    assert [r.asDict() for r in rows] == [{"name": None, "note": 'say "hi"'},
                                          {"name": "b", "note": "two\nlines"}]


def test_csv_round_trip_keeps_text(spark, tmp_dir):
    rows = [("a", "c1", 'comma, "quote"', 2019), ("b", "c2", "  padded\nline  ", 2019),
            ("c", "c3", "", 2020), ("d", "c4", None, 2020), ("e", "c5", "Empty", 2020),
            ("f", "c6", "Zürich " + "x" * 5000, 2018)]
    df = spark.createDataFrame(rows, "identifier string, container_number string, "
                                     "description_text string, identifier_year int")
    write_csv(df, os.path.join(tmp_dir, "cargo"), partition_by=["identifier_year"])
    back = read_csv(spark, os.path.join(tmp_dir, "cargo"), df.schema, na_values=None)
    assert sorted(back.select(*df.columns).collect()) == sorted(df.collect())


def _cargo(spark, rows):
    return spark.createDataFrame(
        [{"identifier": i, "container_number": c, "description_sequence_number": 1,
          "piece_count": 1, "description_text": d, "identifier_year": 2019} for i, c, d in rows],
        SHIP_CARGO)


def _header(spark, rows):
    return spark.createDataFrame(
        [{"identifier": i, "estimated_arrival_date": e, "actual_arrival_date": a,
          "identifier_year": 2019} for i, e, a in rows], SHIP_HEADER)


def test_days_between_is_fractional(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2, 12)),
                                (dt.datetime(2020, 1, 3), dt.datetime(2020, 1, 1)),
                                (dt.datetime(2020, 1, 3), None)], "e timestamp_ntz, a timestamp_ntz")
    assert [r[0] for r in df.select(days_between("e", "a")).collect()] == [1.5, -2.0, None]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (None,)], "v double")
    row = describe(df, ["v"]).first()
    assert (row["count"], row.q25, row.q50, row.q75) == (4, 1.75, 2.5, 3.25)


def test_head_sorted_sorts_only_the_head(spark):
    from lakelayer.operators.ordering import head_sorted
    df = spark.createDataFrame([(0, "c"), (1, None), (2, "b"), (3, "a")], "pos int, v string")
    assert [r.v for r in head_sorted(df, 3, ["pos"], "v").collect()] == ["b", "c", None]
