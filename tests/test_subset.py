"""The yearly draw: exact sizes, no repeats, and a draw that depends on the seed alone."""

from collections import Counter

from pyspark.sql import functions as F

from cityline.plans.batch import typed_requests
from cityline.plans.subset import draw_by_year, representative_subset
from cityline.schema import STAGING_COLUMNS
from cityline.sources.catalog import Tables

from .conftest import data_dir


def test_each_year_gives_its_share(spark):
    folder = data_dir("sf0.01")
    population = {}
    for row in typed_requests(spark, folder).select("RequestID", "CreatedDate").where("RequestID IS NOT NULL AND CreatedDate IS NOT NULL").collect():
        population[row[0]] = min(row[1], population.get(row[0], row[1]))
    sizes = Counter(created.year for created in population.values())
    subset = representative_subset(spark, folder)
    assert subset.columns == typed_requests(spark, folder).columns
    drawn = {row["RequestID"]: row["CreatedDate"] for row in subset.collect()}
    assert Counter(created.year for created in drawn.values()) == {year: int(n * 0.2 + 0.5) for year, n in sizes.items()}
    assert all(population[key] == created for key, created in drawn.items())


def test_small_years_ties_and_seeds(spark):
    rows = spark.range(403).select(
        F.col("id").alias("RequestID"), F.make_date(F.when(F.col("id") < 3, 2020).otherwise(2021), F.lit(1), F.lit(1)).alias("CreatedDate")
    )

    def draw(frame, seed):
        return sorted(row["RequestID"] for row in draw_by_year(frame, 0.2, seed).collect())

    first = draw(rows, 1)
    assert (sum(key < 3 for key in first), sum(key >= 3 for key in first), len(set(first))) == (1, 80, 81)
    assert draw(rows.repartition(7), 1) == first
    assert draw(rows, 2) != first
    assert draw(rows.limit(0), 1) == []


def test_whole_rows_are_shuffled_only_for_the_draw(spark):
    # Made-up requests: every one has a second version in the next year, which never stands for it.
    row = {name: F.lit("") for name in STAGING_COLUMNS}
    keys = spark.range(2000).select((F.col("id") % 1000).cast("string").alias("key"), F.when(F.col("id") < 1000, "2020").otherwise("2021").alias("year"))
    created = F.concat(F.lit("01/02/"), F.when(F.col("key") < "5", F.col("year")).otherwise(F.col("year") + 1).cast("int").cast("string"), F.lit(" 10:00:00 AM"))
    staging = keys.select(*[value.alias(name) for name, value in {**row, "unique_key": F.col("key"), "created_date": created}.items()])
    subset = representative_subset(spark, Tables(spark, frames={"request_extract": staging}))
    first = {str(k): 2020 if str(k) < "5" else 2021 for k in range(1000)}
    drawn = {r["SourceKey"]: r["CreatedDate"].year for r in subset.collect()}
    assert drawn.items() <= first.items()
    assert Counter(drawn.values()) == {year: int(n * 0.2 + 0.5) for year, n in Counter(first.values()).items()}
    plan = subset._jdf.queryExecution().optimizedPlan().toString()
    aggregate = plan.index("min_by")
    assert "highest" in plan[aggregate:], "rows outside the draw reach the grouping of whole rows"
