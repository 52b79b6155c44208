"""Jobs without a SQL statement of their result, checked against brute-force computations."""

from __future__ import annotations

import math
import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest

from lakelayer.jobs import activity, environment, language
from lakelayer.operators.profiling import exact_quantiles

SCALES = ["sf0.001", "odd"]


def _java_double(x: float) -> str:
    """Text of a double as the JVM prints it: plain from 1e-3 to 1e7, else scientific."""
    from decimal import Decimal
    if x == 0:
        return "0.0" if math.copysign(1, x) > 0 else "-0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        return text if "." in text else text + ".0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    exponent = exp + len(Decimal(repr(x)).as_tuple().digits) - 1
    return f"{'-' if sign else ''}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def _round4(x: float) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    d = Decimal(repr(x)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    return float(d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("scale", SCALES)
def test_schema_profile_counts_every_field(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    table = pq.read_table(os.path.join(root, "gh_events.parquet")).to_pylist()
    got = {r.field_path: (r.rows, r.non_null)
           for r in activity.event_schema_profile(spark, root).collect()}

    expected: dict[str, int] = {}

    def visit(record, fields, prefix):
        for name, sub in fields.items():
            path = f"{prefix}{name}"
            value = None if record is None else record.get(name)
            expected[path] = expected.get(path, 0) + (value is not None)
            if isinstance(sub, dict):
                visit(value, sub, path + ".")

    def shape(dtype):
        import pyarrow as pa
        if pa.types.is_struct(dtype):
            return {dtype.field(i).name: shape(dtype.field(i).type) for i in range(dtype.num_fields)}
        return None

    schema = pq.read_schema(os.path.join(root, "gh_events.parquet"))
    fields = {f.name: shape(f.type) for f in schema}
    for record in table:
        visit(record, fields, "")
    assert set(got) == set(expected)
    for path, count in expected.items():
        assert got[path] == (len(table), count), path


@pytest.mark.parametrize("scale", SCALES)
def test_as_written_enrichment_matches_pandas(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    pdf = pd.read_parquet(os.path.join(root, "air_readings.parquet"))
    kept = pdf[(pdf.utc_year == 2022) & pdf.utc_month.isin([8, 9])
               & pdf.latitude.notna() & pdf.longitude.notna()].copy()
    kept["latitude"] = kept.latitude.map(_round4)
    kept["longitude"] = kept.longitude.map(_round4)
    measures = [c for c in pdf.columns if c.endswith("_ppm")]
    expected = {}
    for grain, keys in (("daily", ["utc_day"]), ("monthly", ["utc_month"]),
                        ("yearly", ["utc_year"])):
        means = kept.groupby(["location", *keys])[measures].mean()
        for m in measures:
            for key, value in means[m].items():
                expected[(grain, m, key)] = value
    rows = environment.air_enriched_as_written(spark, root).collect()
    assert rows
    for r in rows:
        assert r.location_id == f"{_java_double(r.latitude)}, {_java_double(r.longitude)}"
        for grain, key_cols in (("daily", ["utc_day"]), ("monthly", ["utc_month"]),
                                ("yearly", ["utc_year"])):
            key = (r.location, *[r[k] for k in key_cols])
            for m in measures:
                want = expected[(grain, m, key)]
                got = r[f"{m}_{grain}"]
                if want is None or (isinstance(want, float) and math.isnan(want)):
                    assert got is None
                else:
                    assert got == pytest.approx(want, rel=1e-9)
    distinct = kept.drop(columns=["source_file", "landed_at"]).drop_duplicates()
    assert len(rows) == len(distinct)


def test_java_double_text():
    assert [_java_double(x) for x in (41.5, 5.0e-4, 0.0, -81.6937, 1.0e-5)] == [
        "41.5", "5.0E-4", "0.0", "-81.6937", "1.0E-5"]


def test_language_breakdown_adds_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    breakdown = language.language_breakdown(spark, root).collect()
    messages = activity.commit_messages(spark, root)
    assert sum(r.messages for r in breakdown) == messages.count()
    assert {r.language for r in breakdown} <= {"en", "de", "es", "fr", None}


def test_star_counts_match_each_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    counts = {r["table"]: r["rows"] for r in activity.build_activity_star(spark, root).collect()}
    assert counts["fact"] == activity.activity_fact(spark, root).count()
    assert counts["dim_repo"] == activity.repo_dimension(spark, root).count()
    assert counts["dim_commits"] == activity.commits_dimension(spark, root).count()
    assert set(counts) == {"fact", "dim_event", "dim_actor", "dim_org", "dim_repo",
                           "dim_commits", "dim_payload"}


def test_exact_quantiles_over_many_ranges(spark):
    draw = random.Random(5)
    rows = [(draw.choice([1.0, 1.0, 7.5, draw.uniform(-50, 50)]), draw.gauss(0, 9) if i % 3 else None) for i in range(2001)]
    wanted = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "a double, b double"), ["a", "b"], wanted, buckets=16).collect()
    assert len(found) == 2
    for row in found:
        values = sorted(r["ab".index(row.column_name)] for r in rows if r["ab".index(row.column_name)] is not None)
        assert row.n == len(values)
        for i, q in enumerate(wanted):
            low = int(q * (len(values) - 1))
            high = min(low + 1, len(values) - 1)
            assert row[f"q{i}"] == pytest.approx(values[low] + (q * (len(values) - 1) - low) * (values[high] - values[low]))
