"""Source files staged by column name, checked against Python's csv module."""

import csv
import io
import os

import pytest

from cityline.plans import ingest
from cityline.schema import SOURCE_HEADER, STAGING_COLUMNS
from cityline.sources.catalog import Tables
from cityline.sources.extracts import NEEDED_COLUMNS

from .conftest import data_dir

NAMES = {name.lower(): column for column, name in zip(STAGING_COLUMNS, SOURCE_HEADER, strict=True) if column in NEEDED_COLUMNS}


def _expected(files):
    staged, report = [], []
    for file_name, lines in files.items():
        reader = csv.reader(io.StringIO("\n".join(lines) + "\n", newline=""))
        header, last = [name.strip(" ") for name in next(reader)], reader.line_num
        held = [NAMES.get(name.lower()) for name in header]
        usable = all(held.count(column) == 1 for column in NEEDED_COLUMNS)
        counts = [0, 0, 0, 0]
        for fields in reader:
            start, last, fields = last + 1, reader.line_num, fields or [""]
            fit = usable and len(fields) == len(header)
            counts = [n + one for n, one in zip(counts, (1, len(fields) < len(header), len(fields) > len(header), fit), strict=True)]
            if fit:
                needed = [fields[held.index(column)] for column in NEEDED_COLUMNS]
                others = tuple((name, value) for name, column, value in zip(header, held, fields, strict=True) if column is None)
                staged.append((*needed, others, needed[0].strip(" "), file_name, start))
        report.append((file_name, len(header), tuple(sorted(set(NEEDED_COLUMNS) - set(held))), *counts))
    return sorted(staged), sorted(report)


def _check(spark, tables, files):
    staged, report = _expected(files)
    got = ingest.stage_source_extract(spark, tables).collect()
    assert sorted((*row[:17], tuple(map(tuple, row["other_fields"])), *row[18:]) for row in got) == staged
    got = ingest.source_import_report(spark, tables).collect()
    assert sorted((*row[:2], tuple(row[2]), *row[3:]) for row in got) == report


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_files_match_csv_module(spark, scale):
    folder = data_dir(scale)
    files = {}
    for row in spark.read.parquet(os.path.join(folder, "source_lines.parquet")).orderBy("file_name", "line_no").collect():
        files.setdefault(row["file_name"], []).append(row["line"])
    _check(spark, folder, files)


def test_headers_by_name(spark):
    # Made-up files: other column order and letter case, a column twice, a column missing, a header alone.
    header = [name for name in SOURCE_HEADER if name.lower() in NAMES]
    record = [str(i) for i in range(17)]
    files = {
        "a": [",".join(["Ramp", *(f" {name.upper()} " for name in reversed(header))]), ",".join(['6" MAIN', *record]), ",".join(record), "", '"x\ny"'.split("\n")[0], 'y"'],
        "b": [",".join([*header, "city"]), ",".join([*record, "z"])],
        "c": [",".join(header[1:]), ",".join(record[1:])],
        "d": [",".join(header)],
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    _check(spark, Tables(spark, frames={"source_lines": lines}), files)
    assert ingest.stage_source_extract(spark, Tables(spark, frames={"source_lines": lines.limit(0)})).count() == 0
