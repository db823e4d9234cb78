"""Delivered-file parsing, checked against Python's csv module as a brute-force reader."""

import csv
import io
import os

import duckdb
from pyspark.sql import functions as F
import pytest

from cityline.plans import ingest
from cityline.schema import LINES_SCHEMA, SOURCE_HEADER
from cityline.sources.catalog import Tables

from .conftest import data_dir


def _expected(files: dict[str, list[str]]):
    staged, rejects = [], []
    for name, lines in files.items():
        reader = csv.reader(io.StringIO("\n".join(lines), newline=""))
        prev = 0
        for i, rec in enumerate(reader):
            start, prev = prev + 1, reader.line_num
            if i == 0:
                if tuple(rec) != SOURCE_HEADER:
                    rejects.append((name, 1, "bad_header", len(rec), lines[0]))
                    break
                continue
            if len(rec) != len(SOURCE_HEADER):
                rejects.append((name, start, "field_count", len(rec), "\n".join(lines[start - 1 : prev])))
            else:
                staged.append((*rec, rec[0].strip(" "), name, start))
    return sorted(staged), sorted(rejects)


def _lines_frame(spark, files):
    rows = [(name, i + 1, line, None) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_csv_module(spark, scale):
    folder = data_dir(scale)
    rows = duckdb.sql(
        f"SELECT file_name, line FROM '{os.path.join(folder, 'extract_lines.parquet')}' ORDER BY file_name, line_no"
    ).fetchall()
    files: dict[str, list[str]] = {}
    for name, line in rows:
        files.setdefault(name, []).append(line)
    staged, rejects = _expected(files)
    assert sorted(tuple(r) for r in ingest.stage_extract_files(spark, folder).collect()) == staged
    assert sorted(tuple(r) for r in ingest.import_rejects(spark, folder).collect()) == rejects


def _record(key: str, **overrides) -> list[str]:
    values = dict(zip(SOURCE_HEADER, [""] * len(SOURCE_HEADER)))
    values["Unique Key"] = key
    values.update(overrides)
    return list(values.values())


def _csv_line(fields: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerow(fields)
    return out.getvalue().rstrip("\n")


def test_odd_records_and_headers(spark):
    # Made-up deliveries: quoted commas, doubled quotes, a quoted newline, a short
    # record, a junk line and a file whose header is wrong.
    header = ",".join(SOURCE_HEADER)
    tricky = _record(" 11 ", **{"Resolution Description": 'said "hi", then\nleft', "Agency": "A,B"})
    good_file = [header, _csv_line(_record("10")), *_csv_line(tricky).split("\n"), "12,01/01/2020 01:00:00 AM", "#### junk ####"]
    bad_file = ["Unique Key,Created Date", _csv_line(_record("13"))]
    files = {"a.csv": good_file, "b.csv": bad_file}
    staged, rejects = _expected(files)
    t = Tables(spark, frames={"extract_lines": _lines_frame(spark, files)})
    got_staged = sorted(tuple(r) for r in ingest.stage_extract_files(spark, t).collect())
    got_rejects = sorted(tuple(r) for r in ingest.import_rejects(spark, t).collect())
    assert got_staged == staged
    assert got_rejects == rejects
    assert sorted(r[0] for r in got_staged) == [" 11 ", "10"]
    assert [r[2] for r in got_rejects] == ["field_count", "field_count", "bad_header"]


def test_reconcile_appends_once(spark, scratch):
    folder = data_dir("sf0.01")
    staging_path = os.path.join(scratch, "staging")
    spark.read.parquet(os.path.join(folder, "request_extract.parquet")).write.parquet(staging_path)
    lines = spark.read.parquet(os.path.join(folder, "extract_lines.parquet"))
    expected = ingest.reconcile_staging(spark, folder).count()
    first = ingest.append_missing_records(spark, lines, staging_path).first()
    second = ingest.append_missing_records(spark, lines, staging_path).first()
    assert first["Appended"] == expected
    assert first["StagedAfter"] == first["StagedBefore"] + expected
    assert second["Appended"] == 0
    assert second["StagedAfter"] == first["StagedAfter"]


def test_empty_line_is_a_rejected_record(spark):
    # Made-up delivery whose last physical line is empty: it cannot fit the header,
    # so it is reported rather than silently skipped.
    files = {"c.csv": [",".join(SOURCE_HEADER), _csv_line(_record("20")), ""]}
    t = Tables(spark, frames={"extract_lines": _lines_frame(spark, files)})
    assert [tuple(r) for r in ingest.import_rejects(spark, t).collect()] == [("c.csv", 3, "field_count", 1, "")]
    assert ingest.stage_extract_files(spark, t).count() == 1


def test_write_staging_reports_counts_and_keeps_rejects_apart(spark, scratch):
    folder = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(folder, "extract_lines.parquet"))
    report = ingest.write_staging(spark, lines, os.path.join(scratch, "staging"), os.path.join(scratch, "rejects")).first()
    staged = ingest.stage_extract_files(spark, folder).count()
    rejects = ingest.import_rejects(spark, folder).count()
    assert report["StagedRows"] == staged and report["RejectedUnits"] == rejects
    assert report["SourceRecords"] == staged + rejects


def test_key_ordered_staging_is_sorted_within_files(spark, scratch):
    folder = data_dir("sf0.01")
    staging = spark.read.parquet(os.path.join(folder, "request_extract.parquet"))
    path = os.path.join(scratch, "ordered")
    ingest.write_key_ordered_staging(staging, path, partitions=4)
    written = spark.read.parquet(path)
    assert written.count() == staging.count()
    per_file = {}
    for r in written.select(F.input_file_name().alias("f"), F.trim("unique_key").alias("k")).collect():
        per_file.setdefault(r["f"], []).append(r["k"])
    assert all(keys == sorted(keys) for keys in per_file.values())


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_delivery_summary_matches_csv_module(spark, scale):
    folder = data_dir(scale)
    rows = duckdb.sql(
        f"SELECT file_name, line FROM '{os.path.join(folder, 'extract_lines.parquet')}' ORDER BY file_name, line_no"
    ).fetchall()
    files: dict[str, list[str]] = {}
    for name, line in rows:
        files.setdefault(name, []).append(line)
    staged_keys = {
        r[0].strip(" ")
        for r in duckdb.sql(f"SELECT unique_key FROM '{os.path.join(folder, 'request_extract.parquet')}'").fetchall()
    }
    staged, rejects = _expected(files)
    expected = {}
    for name in files:
        keys = {r[30] for r in staged if r[31] == name}
        expected[name] = (
            sum(1 for r in staged if r[31] == name),
            sum(1 for r in rejects if r[0] == name),
            len({k for k in keys if k and k not in staged_keys}),
            len({k for k in keys if k in staged_keys}),
        )
    got = {r["file_name"]: tuple(r)[2:] for r in ingest.delivery_summary(spark, folder).collect()}
    assert got == expected
