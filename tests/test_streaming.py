"""Streaming jobs over a landing folder, with files arriving in two deliveries and a restart between."""

import csv
import datetime as dt
import io
import os

from cityline.plans import ingest
from cityline.schema import LINES_SCHEMA, SOURCE_HEADER
from cityline.sources.catalog import Tables
from cityline.streaming import deliveries as D


def _record(key, created="01/02/2020 10:00:00 AM", problem="Noise", **extra):
    # Made-up request record; fields not given stay blank.
    values = dict.fromkeys(SOURCE_HEADER, "")
    values.update({"Unique Key": key, "Created Date": created, "Agency": "AG1", "Agency Name": "Agency One",
                   "Problem (formerly Complaint Type)": problem, "Incident Address": "1 MAIN ST", "Borough": "BRONX"})
    values.update(extra)
    return list(values.values())


def _text(rows, header=SOURCE_HEADER):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    writer.writerows(rows)
    return out.getvalue()


DELIVERIES = [
    {
        "f1.csv": _text([_record("1"), _record("2", **{"Resolution Description": 'note, "quoted"\nsecond line'})]) + "short,record\n",
        "f2.csv": _text([_record("3", created="03/05/2021 01:00:00 PM"), _record("1")]),
    },
    {
        "f3.csv": _text([_record("4"), _record("3", created="02/01/2021 09:00:00 AM")]),
        "f4.csv": _text([_record("5")], header=("Unique Key", "Created")),
    },
]


def _deliver(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


def _run_twice(spark, scratch, handler):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    for files in DELIVERIES:
        _deliver(landing, files)
        D.stream_files_once(spark, landing, handler, checkpoint, max_files_per_trigger=1)
    # A restart with nothing new must change nothing.
    D.stream_files_once(spark, landing, handler, checkpoint)


def _lines(spark):
    rows = []
    for files in DELIVERIES:
        for name, text in files.items():
            for i, line in enumerate(text.split("\n")[:-1], start=1):
                rows.append((name, i, line, None))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_stream_rejects_equal_batch_rejects(spark, scratch):
    sink = os.path.join(scratch, "quarantine")
    _run_twice(spark, scratch, D.rejects_handler(sink))
    got = sorted(tuple(r) for r in D.read_quarantine(spark, sink).collect())
    t = Tables(spark, frames={"extract_lines": _lines(spark)})
    assert got == sorted(tuple(r) for r in ingest.import_rejects(spark, t).collect())
    assert sorted((r[0], r[2]) for r in got) == [("f1.csv", "field_count"), ("f4.csv", "bad_header")]


def test_stream_quality_counts_each_file_once(spark, scratch):
    sink = os.path.join(scratch, "quality")
    _run_twice(spark, scratch, D.quality_handler(sink))
    got = {r["CheckName"]: r["Value"] for r in D.read_quality(spark, sink).collect()}
    assert got["Records"] == 6 and got["Rejects"] == 2 and got["MissingClosedDate"] == 6


def test_stream_reconcile_appends_each_record_once(spark, scratch):
    staging = spark.createDataFrame([(" 1 ",)], "unique_key string")
    sink = os.path.join(scratch, "appended")
    _run_twice(spark, scratch, D.reconcile_handler(staging, sink))
    keys = sorted(r["request_id_check"] for r in D.read_appended(spark, sink).collect())
    assert keys == ["2", "3", "3", "4"]  # key 3 arrives as two different records


def test_stream_monthly_intake_uses_earliest_creation(spark, scratch):
    sink = os.path.join(scratch, "intake")
    _run_twice(spark, scratch, D.intake_handler(sink))
    got = [tuple(r) for r in D.read_monthly_intake(spark, sink).collect()]
    assert got == [(2020, 1, 3), (2021, 2, 1)]


def _lines_of(spark, files):
    rows = [(name, i, line, None) for name, text in files.items() for i, line in enumerate(text.split("\n")[:-1], start=1)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_one_file_read_by_several_tasks_gives_the_batch_result(spark, scratch):
    texts = [_record(str(k), **{"Resolution Description": f"é {k}\n\n\"x\" " * (k % 3)}) for k in range(200)]
    files = {"big.csv": _text(texts) + "short,record\n", "small.csv": _text([_record("1")])}
    _deliver(os.path.join(scratch, "landing"), files)
    seen = []

    def collect(batch, epoch):
        seen.append((batch.select("file_name", "split").distinct().count(), sorted(tuple(r) for r in D.delivered_lines(batch).drop("arrived_at").collect())))

    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        D.stream_files_once(spark, os.path.join(scratch, "landing"), collect, os.path.join(scratch, "ckpt"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (splits, lines), = seen
    assert splits > 10
    assert lines == sorted(tuple(r) for r in _lines_of(spark, files).drop("arrived_at").collect())
