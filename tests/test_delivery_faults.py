"""Faults that must not lose data: stray quotes, several streams into one model, mixed spellings."""

import csv
import io
import os

import pytest

from cityline.functions.text import folded
from cityline.operators.ranking import dense_rank_within, peer_count_rank
from cityline.sources.delivered import assemble_records, field_count

# Made-up lines with quotes in places where they are plain text.
LINES = [
    'a,12" PIPE RD,c',
    'b,"two',
    'lines, ""quoted""",c',
    'c,6" and 8" pipes,d',
    'junk " line',
    'd,"x","y ""z"" "',
    '"e","open',
    '",still open',
    '","f"',
    'g,h,i',
]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 100])
def test_quotes_open_fields_only_where_they_start(spark, block_lines):
    rows = [("f", i + 1, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").selectExpr("*", "timestamp_ntz'2026-01-01' AS arrived_at")
    records = assemble_records(lines, block_lines)
    got = [r["n"] for r in records.select("source_line", field_count(records["record"]).alias("n")).orderBy("source_line").collect()]
    assert got == [len(fields) for fields in csv.reader(io.StringIO("\n".join(LINES), newline=""))]


def test_spellings_of_a_borough_share_one_ranking(spark):
    rows = [("BRONX", "a", 5), ("BRONX", "b", 4), ("BRONX", "c", 3), ("BRONX", "d", 2), ("Bronx", "e", 1)]
    counts = spark.createDataFrame(rows, "Borough string, Problem string, n int")
    for rank in (peer_count_rank, dense_rank_within):
        ranked = rank(counts, [folded("Borough")], "n", "r")
        assert {r["Problem"]: r["r"] for r in ranked.collect()}["e"] == 5
