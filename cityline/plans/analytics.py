"""Analytical questions over the stored model: workload, channels, closure times, trends, rankings.

Every job reduces the request fact on its numeric keys first (map-side partial
aggregation absorbs hot agencies, locations and categories), then joins the
much smaller aggregate to the dimensions, and only then folds text spellings
that compare equal. No job sends a raw request row through a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    count_if,
    folded,
    folded_in,
    round_ratio,
    trim_spaces,
    valid_closure,
    whole_minutes,
)
from ..operators.grouping import fold_groups
from ..operators.ranking import dense_rank_within, peer_count_rank
from ..sources.catalog import Tables, as_tables

FIVE_BOROUGHS = ("BROOKLYN", "QUEENS", "BRONX", "MANHATTAN", "STATEN ISLAND")
UNKNOWN = "Unknown"


# --------------------------------------------------------------------------- helpers


def _borough_per_location(t: Tables) -> DataFrame:
    return t.incident_location.select("location_id", "borough")


def _problem_per_category(t: Tables) -> DataFrame:
    return t.problemcategory.select("category_id", "problem")


def _closures(sr: DataFrame) -> DataFrame:
    """Requests closed at or after creation, with their whole-minute duration."""
    return sr.where(valid_closure("created_date", "closed_date")).withColumn(
        "minutes", whole_minutes("created_date", "closed_date")
    )


def _closure_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("ClosedRequests"),
        F.sum("minutes").alias("minutes_sum"),
        F.max("minutes").alias("minutes_max"),
    ]


def _reclosure_aggs() -> list[Column]:
    return [
        F.sum("ClosedRequests").alias("ClosedRequests"),
        F.sum("minutes_sum").alias("minutes_sum"),
        F.max("minutes_max").alias("minutes_max"),
    ]


def _closure_figures(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "AvgHoursToClose", round_ratio("minutes_sum", F.col("ClosedRequests") * F.lit(60), 1)
    ).withColumn("MaxDaysToClose", round_ratio("minutes_max", F.lit(1440), 1))


def _join_agency(counts: DataFrame, agency: DataFrame, code_col: str = "agency_code") -> DataFrame:
    """Inner-join grouped rows to the agency dimension on codes compared ignoring case/accents."""
    a = agency.select(F.col("agency_code").alias("AgencyCode"), F.col("agency_name").alias("AgencyName"))
    return counts.join(a, folded(counts[code_col]) == folded(a["AgencyCode"]), "inner")


def _borough_counts(t: Tables, sr: DataFrame, aggs: list[Column], reaggs: list[Column]) -> DataFrame:
    """Aggregate requests per borough group; no location or no borough gives 'Unknown'.

    ``aggs`` reduce request rows per location; ``reaggs`` combine those partial
    results by output name (sums add, maxima take the maximum) at the later levels.
    """
    per_location = sr.groupBy("location_id").agg(*aggs)
    loc = _borough_per_location(t)
    joined = per_location.join(loc, "location_id", "left").withColumn(
        "Borough", F.coalesce(F.col("borough"), F.lit(UNKNOWN))
    )
    per_spelling = joined.groupBy("Borough").agg(*reaggs)
    return fold_groups(per_spelling, ["Borough"], reaggs)


def _five_borough_problem_counts(t: Tables, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Request counts per (borough, problem [, extra]) for the five boroughs, folded."""
    sr = t.servicerequest
    extra_cols = [F.year("created_date").alias("RequestYear")] if "RequestYear" in extra_keys else []
    per_ids = sr.groupBy("location_id", "category_id", *extra_cols).agg(F.count(F.lit(1)).alias("n"))
    loc = _borough_per_location(t).where(folded_in("borough", FIVE_BOROUGHS))
    cat = _problem_per_category(t)
    joined = per_ids.join(loc, "location_id", "inner").join(cat, "category_id", "inner")
    per_spelling = joined.groupBy(*extra_keys, F.col("borough").alias("Borough"), F.col("problem").alias("Problem")).agg(
        F.sum("n").alias("n")
    )
    return fold_groups(
        per_spelling, ["Borough", "Problem"], [F.sum("n").alias("TotalRequests")], exact_keys=extra_keys
    )


# --------------------------------------------------------------------------- jobs


def table_counts(spark: SparkSession, tables) -> DataFrame:
    """Row count of each of the four model tables, one labelled row each."""
    t = as_tables(spark, tables)
    parts = [
        t.get(name).agg(F.count(F.lit(1)).alias("TotalRows")).select(F.lit(name).alias("TableName"), "TotalRows")
        for name in ("agency", "problemcategory", "incident_location", "servicerequest")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_audit(spark: SparkSession, tables) -> DataFrame:
    """Date range of stored requests, missing closed dates and closures before creation."""
    sr = as_tables(spark, tables).servicerequest
    return sr.agg(
        F.min("created_date").alias("EarliestCreatedDate"),
        F.max("created_date").alias("LatestCreatedDate"),
        count_if(F.col("closed_date").isNull()).cast("bigint").alias("MissingClosedDate"),
        count_if(F.col("closed_date") < F.col("created_date")).cast("bigint").alias("ClosedBeforeCreated"),
    )


def requests_by_year(spark: SparkSession, tables) -> DataFrame:
    """Number of stored requests per creation year, ascending."""
    sr = as_tables(spark, tables).servicerequest
    return (
        sr.groupBy(F.year("created_date").alias("RequestYear"))
        .agg(F.count(F.lit(1)).alias("TotalRequests"))
        .orderBy("RequestYear")
    )


def requests_by_agency(spark: SparkSession, tables) -> DataFrame:
    """Request workload per agency with its name, busiest first."""
    t = as_tables(spark, tables)
    per_code = t.servicerequest.groupBy("agency_code").agg(F.count(F.lit(1)).alias("n"))
    per_group = fold_groups(per_code, ["agency_code"], [F.sum("n").alias("TotalRequests")])
    return (
        _join_agency(per_group, t.agency)
        .select("AgencyCode", "AgencyName", "TotalRequests")
        .orderBy(F.desc("TotalRequests"), "AgencyCode")
    )


def requests_by_borough(spark: SparkSession, tables) -> DataFrame:
    """Request count per borough; requests with no location or borough count under 'Unknown'."""
    t = as_tables(spark, tables)
    out = _borough_counts(
        t, t.servicerequest, [F.count(F.lit(1)).alias("TotalRequests")], [F.sum("TotalRequests").alias("TotalRequests")]
    )
    return out.select("Borough", "TotalRequests").orderBy(F.desc("TotalRequests"), "Borough")


def _problem_totals(t: Tables) -> DataFrame:
    per_category = t.servicerequest.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_category.join(_problem_per_category(t), "category_id", "inner")
    per_spelling = joined.groupBy(F.col("problem").alias("Problem")).agg(F.sum("n").alias("n"))
    return fold_groups(per_spelling, ["Problem"], [F.sum("n").alias("TotalRequests")])


def top_problems(spark: SparkSession, tables, limit: int = 10) -> DataFrame:
    """The most frequent problems, summed over their details; ties broken by problem text."""
    t = as_tables(spark, tables)
    return _problem_totals(t).orderBy(F.desc("TotalRequests"), "Problem").limit(limit)


def _channel(c: str = "submission_channel") -> Column:
    ch = trim_spaces(c)
    return F.when(ch.isNull() | (ch == F.lit("")), F.lit(UNKNOWN)).otherwise(ch)


def channel_share(spark: SparkSession, tables) -> DataFrame:
    """Requests and percentage of all requests per submission channel; blank or missing is 'Unknown'."""
    sr = as_tables(spark, tables).servicerequest
    per_spelling = sr.groupBy(_channel().alias("SubmissionChannel")).agg(F.count(F.lit(1)).alias("n"))
    groups = fold_groups(per_spelling, ["SubmissionChannel"], [F.sum("n").alias("TotalRequests")])
    # The window runs over the handful of channel groups, never over request rows.
    total = F.sum("TotalRequests").over(Window.partitionBy())
    return groups.select(
        "SubmissionChannel",
        "TotalRequests",
        round_ratio(F.col("TotalRequests") * F.lit(100), total, 2).alias("PctOfAllRequests"),
    ).orderBy(F.desc("TotalRequests"), "SubmissionChannel")


def resolution_time_by_agency(spark: SparkSession, tables, min_closed: int = 1000) -> DataFrame:
    """Average and longest time to close per agency over valid closures; slowest first."""
    t = as_tables(spark, tables)
    per_code = _closures(t.servicerequest).groupBy("agency_code").agg(*_closure_aggs())
    per_group = fold_groups(per_code, ["agency_code"], _reclosure_aggs())
    joined = _join_agency(per_group, t.agency).where(F.col("ClosedRequests") >= F.lit(min_closed))
    return (
        _closure_figures(joined)
        .select("AgencyCode", "AgencyName", "ClosedRequests", "AvgHoursToClose", "MaxDaysToClose")
        .orderBy(F.desc("AvgHoursToClose"), "AgencyCode")
    )


def problem_rank(spark: SparkSession, tables, limit: int = 5) -> DataFrame:
    """Problems ranked city-wide by request count with dense ranks; the first ``limit`` rows."""
    t = as_tables(spark, tables)
    totals = _problem_totals(t)
    # One row per problem group (bounded by the category dimension), so a global window is cheap.
    ranked = totals.withColumn(
        "ComplaintRank", F.dense_rank().over(Window.orderBy(F.desc("TotalRequests"))).cast("int")
    )
    return ranked.select("Problem", "TotalRequests", "ComplaintRank").orderBy("ComplaintRank", "Problem").limit(limit)


def above_average_agencies(spark: SparkSession, tables) -> DataFrame:
    """Agencies with strictly more requests than the mean count per agency code found in requests."""
    t = as_tables(spark, tables)
    per_code = t.servicerequest.groupBy("agency_code").agg(F.count(F.lit(1)).alias("n"))
    groups = fold_groups(per_code, ["agency_code"], [F.sum("n").alias("TotalRequests")])
    everything = Window.partitionBy()
    # Exact test of n > sum / groups, over the code groups only.
    above = (
        groups.withColumn("__groups", F.count(F.lit(1)).over(everything))
        .withColumn("__total", F.sum("TotalRequests").over(everything))
        .where(F.col("TotalRequests") * F.col("__groups") > F.col("__total"))
    )
    return (
        _join_agency(above, t.agency)
        .select("AgencyCode", "AgencyName", "TotalRequests")
        .orderBy(F.desc("TotalRequests"), "AgencyCode")
    )


def month_over_month(spark: SparkSession, tables, year: int = 2020) -> DataFrame:
    """Monthly counts in one year with change and percent change from the previous calendar month."""
    sr = as_tables(spark, tables).servicerequest
    # Text cast to TIMESTAMP_NTZ involves no time zone, whatever the session's.
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    monthly = (
        sr.where((F.col("created_date") >= start) & (F.col("created_date") < end))
        .groupBy(F.month("created_date").alias("RequestMonth"))
        .agg(F.count(F.lit(1)).alias("TotalRequests"))
    )
    # At most twelve rows, so one ordered window is cheap; the previous row counts
    # only when it is the adjacent month, so a gap is never bridged.
    by_month = Window.orderBy("RequestMonth")
    joined = monthly.withColumn(
        "PrevMonthRequests",
        F.when(
            F.lag("RequestMonth").over(by_month) == F.col("RequestMonth") - 1, F.lag("TotalRequests").over(by_month)
        ),
    )
    change = F.col("TotalRequests") - F.col("PrevMonthRequests")
    return joined.select(
        "RequestMonth",
        "TotalRequests",
        "PrevMonthRequests",
        change.alias("MonthOverMonthChange"),
        round_ratio(change * F.lit(100), "PrevMonthRequests", 1).alias("PctChange"),
    ).orderBy("RequestMonth")


def top_problems_by_borough(spark: SparkSession, tables, k: int = 3) -> DataFrame:
    """Top problems per borough, rank = number of problems with at least as many requests."""
    t = as_tables(spark, tables)
    counts = _five_borough_problem_counts(t)
    ranked = peer_count_rank(counts, [folded("Borough")], "TotalRequests", "RankInBorough")
    return (
        ranked.where(F.col("RankInBorough") <= k)
        .select("Borough", "Problem", "TotalRequests", "RankInBorough")
        .orderBy("Borough", "RankInBorough", "Problem")
    )


def problem_rank_by_borough(spark: SparkSession, tables, k: int = 3) -> DataFrame:
    """Dense rank of problems within each of the five boroughs, ties kept, top ``k`` ranks."""
    t = as_tables(spark, tables)
    counts = _five_borough_problem_counts(t)
    ranked = dense_rank_within(counts, [folded("Borough")], "TotalRequests", "ComplaintRank")
    return (
        ranked.where(F.col("ComplaintRank") <= k)
        .select("Borough", "Problem", "TotalRequests", "ComplaintRank")
        .orderBy("Borough", "ComplaintRank", "Problem")
    )


def top_problems_by_borough_and_year(spark: SparkSession, tables, k: int = 3) -> DataFrame:
    """Top problems per borough in each creation year, ranked as top_problems_by_borough ranks them."""
    t = as_tables(spark, tables)
    counts = _five_borough_problem_counts(t, extra_keys=("RequestYear",))
    ranked = peer_count_rank(counts, ["RequestYear", folded("Borough")], "TotalRequests", "RankInBorough")
    return (
        ranked.where(F.col("RankInBorough") <= k)
        .select("RequestYear", "Borough", "Problem", "TotalRequests", "RankInBorough")
        .orderBy("RequestYear", "Borough", "RankInBorough", "Problem")
    )


def resolution_time_by_borough(spark: SparkSession, tables, min_closed: int = 1000) -> DataFrame:
    """Average and longest time to close per borough over valid closures."""
    t = as_tables(spark, tables)
    out = _borough_counts(t, _closures(t.servicerequest), _closure_aggs(), _reclosure_aggs())
    out = out.where(F.col("ClosedRequests") >= F.lit(min_closed))
    return (
        _closure_figures(out)
        .select("Borough", "ClosedRequests", "AvgHoursToClose", "MaxDaysToClose")
        .orderBy(F.desc("AvgHoursToClose"), "Borough")
    )


def resolution_time_by_problem(spark: SparkSession, tables, min_closed: int = 1000) -> DataFrame:
    """Average and longest time to close per problem (across details) over valid closures."""
    t = as_tables(spark, tables)
    per_category = _closures(t.servicerequest).groupBy("category_id").agg(*_closure_aggs())
    joined = per_category.join(_problem_per_category(t), "category_id", "inner")
    per_spelling = joined.groupBy(F.col("problem").alias("Problem")).agg(*_reclosure_aggs())
    out = fold_groups(per_spelling, ["Problem"], _reclosure_aggs()).where(F.col("ClosedRequests") >= F.lit(min_closed))
    return (
        _closure_figures(out)
        .select("Problem", "ClosedRequests", "AvgHoursToClose", "MaxDaysToClose")
        .orderBy(F.desc("AvgHoursToClose"), "Problem")
    )


def channel_by_agency(spark: SparkSession, tables) -> DataFrame:
    """Requests per agency and channel, with the channel's share of that agency's requests."""
    t = as_tables(spark, tables)
    per_spelling = t.servicerequest.groupBy("agency_code", _channel().alias("SubmissionChannel")).agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = _join_agency(per_spelling, t.agency)
    per_channel = fold_groups(
        joined, ["SubmissionChannel"], [F.sum("n").alias("TotalRequests")], exact_keys=["AgencyCode", "AgencyName"]
    )
    # The window covers one agency's few channel groups.
    agency_total = F.sum("TotalRequests").over(Window.partitionBy("AgencyCode", "AgencyName"))
    return per_channel.select(
        "AgencyCode",
        "AgencyName",
        "SubmissionChannel",
        "TotalRequests",
        round_ratio(F.col("TotalRequests") * F.lit(100), agency_total, 2).alias("PctOfAgencyRequests"),
    ).orderBy("AgencyCode", F.desc("TotalRequests"), "SubmissionChannel")


def monthly_requests_by_borough(spark: SparkSession, tables) -> DataFrame:
    """Request volume per calendar month and borough over the whole period."""
    t = as_tables(spark, tables)
    sr = t.servicerequest
    per_location = sr.groupBy(
        "location_id",
        F.year("created_date").alias("RequestYear"),
        F.month("created_date").alias("RequestMonth"),
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = per_location.join(_borough_per_location(t), "location_id", "left").withColumn(
        "Borough", F.coalesce(F.col("borough"), F.lit(UNKNOWN))
    )
    per_spelling = joined.groupBy("RequestYear", "RequestMonth", "Borough").agg(F.sum("n").alias("n"))
    out = fold_groups(
        per_spelling, ["Borough"], [F.sum("n").alias("TotalRequests")], exact_keys=["RequestYear", "RequestMonth"]
    )
    return out.select("RequestYear", "RequestMonth", "Borough", "TotalRequests").orderBy(
        "RequestYear", "RequestMonth", "Borough"
    )


def open_backlog_by_agency(spark: SparkSession, tables) -> DataFrame:
    """Requests with no closed date per agency code, with the oldest one's creation time."""
    sr = as_tables(spark, tables).servicerequest
    per_code = (
        sr.where(F.col("closed_date").isNull())
        .groupBy("agency_code")
        .agg(F.count(F.lit(1)).alias("OpenRequests"), F.min("created_date").alias("OldestCreatedDate"))
    )
    out = fold_groups(
        per_code, ["agency_code"], [F.sum("OpenRequests").alias("OpenRequests"), F.min("OldestCreatedDate").alias("OldestCreatedDate")]
    )
    return out.select(F.col("agency_code").alias("AgencyCode"), "OpenRequests", "OldestCreatedDate").orderBy(
        F.desc("OpenRequests"), "AgencyCode"
    )


def agency_scorecard(spark: SparkSession, tables) -> DataFrame:
    """One row per agency: workload, missing and invalid closures, and average time to close."""
    t = as_tables(spark, tables)
    sr = t.servicerequest
    valid = valid_closure("created_date", "closed_date")
    minutes = whole_minutes("created_date", "closed_date")
    per_code = sr.groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("TotalRequests"),
        F.sum(F.col("closed_date").isNull().cast("bigint")).alias("MissingClosedDate"),
        F.sum((F.col("closed_date") < F.col("created_date")).cast("bigint")).alias("ClosedBeforeCreated"),
        F.sum(F.coalesce(valid, F.lit(False)).cast("bigint")).alias("ClosedRequests"),
        F.sum(F.when(valid, minutes)).alias("minutes_sum"),
    )
    per_code = per_code.withColumn("ClosedBeforeCreated", F.coalesce("ClosedBeforeCreated", F.lit(0)))
    a = t.agency.select(F.col("agency_code").alias("AgencyCode"), F.col("agency_name").alias("AgencyName"))
    joined = a.join(per_code, folded(a["AgencyCode"]) == folded(per_code["agency_code"]), "left")
    sums = joined.groupBy("AgencyCode", "AgencyName").agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("TotalRequests", "MissingClosedDate", "ClosedBeforeCreated", "ClosedRequests")
        ],
        F.sum("minutes_sum").alias("minutes_sum"),
    )
    return sums.select(
        "AgencyCode",
        "AgencyName",
        "TotalRequests",
        "MissingClosedDate",
        "ClosedBeforeCreated",
        "ClosedRequests",
        F.when(
            F.col("ClosedRequests") > 0,
            round_ratio("minutes_sum", F.col("ClosedRequests") * F.lit(60), 1),
        ).alias("AvgHoursToClose"),
    ).orderBy(F.desc("TotalRequests"), "AgencyCode")


def requests_by_year_and_agency(spark: SparkSession, tables) -> DataFrame:
    """Request count per creation year and agency code group."""
    sr = as_tables(spark, tables).servicerequest
    per_code = sr.groupBy(F.year("created_date").alias("RequestYear"), "agency_code").agg(F.count(F.lit(1)).alias("n"))
    out = fold_groups(per_code, ["agency_code"], [F.sum("n").alias("TotalRequests")], exact_keys=["RequestYear"])
    return out.select("RequestYear", F.col("agency_code").alias("AgencyCode"), "TotalRequests").orderBy(
        "RequestYear", "AgencyCode"
    )


def closure_anomalies(spark: SparkSession, tables) -> DataFrame:
    """Stored requests closed before they were created, with how many whole minutes early."""
    sr = as_tables(spark, tables).servicerequest
    return sr.where(F.col("closed_date") < F.col("created_date")).select(
        F.col("request_id").alias("RequestID"),
        F.col("agency_code").alias("AgencyCode"),
        F.col("created_date").alias("CreatedDate"),
        F.col("closed_date").alias("ClosedDate"),
        whole_minutes("closed_date", "created_date").alias("MinutesEarly"),
    )


def joined_sample(spark: SparkSession, tables, limit: int = 10) -> DataFrame:
    """Smoke test of the star joins: the lowest request IDs with agency, category and location columns."""
    t = as_tables(spark, tables)
    # Take the few lowest IDs first (a per-partition top-k), then join: left joins never drop rows.
    lowest = t.servicerequest.orderBy("request_id").limit(limit)
    a = t.agency.select("agency_code", F.col("agency_name").alias("AgencyName")).withColumnRenamed("agency_code", "a_code")
    c = t.problemcategory.select("category_id", F.col("problem").alias("Problem"), F.col("problem_detail").alias("ProblemDetail"))
    loc = t.incident_location.select("location_id", F.col("borough").alias("Borough"), F.col("city").alias("City"))
    joined = (
        lowest.join(a, folded(lowest["agency_code"]) == folded(a["a_code"]), "left")
        .join(c, "category_id", "left")
        .join(loc, "location_id", "left")
    )
    return joined.select(
        F.col("request_id").alias("RequestID"),
        "AgencyName",
        "Problem",
        "ProblemDetail",
        "Borough",
        "City",
        F.col("created_date").alias("CreatedDate"),
        F.col("status").alias("Status"),
    ).orderBy("RequestID").limit(limit)


def busiest_locations(spark: SparkSession, tables, limit: int = 10) -> DataFrame:
    """The locations with the most requests (a top-k report), with their address and borough.

    Requests are counted per location_id with map-side partial aggregation, so the
    hottest addresses never gather their rows in one task; only the counts meet
    the location dimension. Ties are broken by location_id.
    """
    t = as_tables(spark, tables)
    per_location = (
        t.servicerequest.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("TotalRequests"))
    )
    top = per_location.orderBy(F.desc("TotalRequests"), "location_id").limit(limit)
    loc = t.incident_location.select("location_id", "incident_address", "borough")
    return (
        top.join(loc, "location_id", "left")
        .select(
            F.col("location_id").alias("LocationID"),
            F.col("incident_address").alias("IncidentAddress"),
            F.col("borough").alias("Borough"),
            "TotalRequests",
        )
        .orderBy(F.desc("TotalRequests"), "LocationID")
    )


def closure_rate_by_month(spark: SparkSession, tables) -> DataFrame:
    """Per creation month: requests, how many are validly closed, and that share in percent (1 place)."""
    sr = as_tables(spark, tables).servicerequest
    valid = F.coalesce(valid_closure("created_date", "closed_date"), F.lit(False))
    monthly = sr.groupBy(
        F.year("created_date").alias("RequestYear"), F.month("created_date").alias("RequestMonth")
    ).agg(F.count(F.lit(1)).alias("TotalRequests"), F.sum(valid.cast("bigint")).alias("ClosedRequests"))
    return monthly.select(
        "RequestYear",
        "RequestMonth",
        "TotalRequests",
        "ClosedRequests",
        round_ratio(F.col("ClosedRequests") * F.lit(100), "TotalRequests", 1).alias("PctClosed"),
    ).orderBy("RequestYear", "RequestMonth")


# --------------------------------------------------------------------------- reference SQL
# Independent statements of the same results in DuckDB's dialect, over views named
# like the tables. Text folding there is strip_accents(lower(rtrim(x, ' '))), whole
# minutes are date_sub('minute', a, b), and ratios use the same integer rounding.

TABLE_COUNTS_SQL = """
SELECT 'agency' AS TableName, COUNT(*)::BIGINT AS TotalRows FROM agency
UNION ALL SELECT 'problemcategory', COUNT(*)::BIGINT FROM problemcategory
UNION ALL SELECT 'incident_location', COUNT(*)::BIGINT FROM incident_location
UNION ALL SELECT 'servicerequest', COUNT(*)::BIGINT FROM servicerequest
"""

DATE_AUDIT_SQL = """
SELECT MIN(created_date) AS EarliestCreatedDate, MAX(created_date) AS LatestCreatedDate,
       SUM(CASE WHEN closed_date IS NULL THEN 1 ELSE 0 END)::BIGINT AS MissingClosedDate,
       SUM(CASE WHEN closed_date < created_date THEN 1 ELSE 0 END)::BIGINT AS ClosedBeforeCreated
FROM servicerequest
"""

REQUESTS_BY_YEAR_SQL = """
SELECT CAST(year(created_date) AS INTEGER) AS RequestYear, COUNT(*)::BIGINT AS TotalRequests
FROM servicerequest GROUP BY 1 ORDER BY 1
"""

REQUESTS_BY_AGENCY_SQL = """
WITH g AS (SELECT strip_accents(lower(rtrim(agency_code, ' '))) AS k, COUNT(*) AS n FROM servicerequest GROUP BY 1)
SELECT a.agency_code AS AgencyCode, a.agency_name AS AgencyName, g.n::BIGINT AS TotalRequests
FROM g JOIN agency a ON strip_accents(lower(rtrim(a.agency_code, ' '))) = g.k
ORDER BY TotalRequests DESC, AgencyCode
"""

REQUESTS_BY_BOROUGH_SQL = """
WITH r AS (SELECT COALESCE(l.borough, 'Unknown') AS b
           FROM servicerequest s LEFT JOIN incident_location l ON s.location_id = l.location_id)
SELECT MIN(b) AS Borough, COUNT(*)::BIGINT AS TotalRequests
FROM r GROUP BY strip_accents(lower(rtrim(b, ' '))) ORDER BY TotalRequests DESC
"""

TOP_PROBLEMS_SQL = """
SELECT MIN(c.problem) AS Problem, COUNT(*)::BIGINT AS TotalRequests
FROM servicerequest s JOIN problemcategory c ON s.category_id = c.category_id
GROUP BY strip_accents(lower(rtrim(c.problem, ' ')))
ORDER BY TotalRequests DESC, Problem LIMIT 10
"""

CHANNEL_SHARE_SQL = """
WITH r AS (SELECT CASE WHEN submission_channel IS NULL OR trim(submission_channel, ' ') = '' THEN 'Unknown'
                       ELSE trim(submission_channel, ' ') END AS ch FROM servicerequest),
     g AS (SELECT MIN(ch) AS SubmissionChannel, COUNT(*) AS n FROM r GROUP BY strip_accents(lower(rtrim(ch, ' ')))),
     t AS (SELECT COUNT(*) AS total FROM servicerequest)
SELECT SubmissionChannel, n::BIGINT AS TotalRequests,
       (((2 * 100 * 100 * n + total) // (2 * total)) / 100.0)::DOUBLE AS PctOfAllRequests
FROM g, t ORDER BY TotalRequests DESC
"""

RESOLUTION_TIME_BY_AGENCY_SQL = """
WITH c AS (SELECT strip_accents(lower(rtrim(agency_code, ' '))) AS k, date_sub('minute', created_date, closed_date) AS m
           FROM servicerequest WHERE closed_date IS NOT NULL AND closed_date >= created_date),
     g AS (SELECT k, COUNT(*) AS n, SUM(m) AS s, MAX(m) AS mx FROM c GROUP BY k)
SELECT a.agency_code AS AgencyCode, a.agency_name AS AgencyName, g.n::BIGINT AS ClosedRequests,
       (((2 * 10 * g.s + 60 * g.n) // (2 * 60 * g.n)) / 10.0)::DOUBLE AS AvgHoursToClose,
       (((2 * 10 * g.mx + 1440) // (2 * 1440)) / 10.0)::DOUBLE AS MaxDaysToClose
FROM g JOIN agency a ON strip_accents(lower(rtrim(a.agency_code, ' '))) = g.k
WHERE g.n >= 1000 ORDER BY AvgHoursToClose DESC
"""

PROBLEM_RANK_SQL = """
WITH g AS (SELECT MIN(c.problem) AS Problem, COUNT(*)::BIGINT AS TotalRequests
           FROM servicerequest s JOIN problemcategory c ON s.category_id = c.category_id
           GROUP BY strip_accents(lower(rtrim(c.problem, ' '))))
SELECT Problem, TotalRequests, CAST(DENSE_RANK() OVER (ORDER BY TotalRequests DESC) AS INTEGER) AS ComplaintRank
FROM g ORDER BY ComplaintRank, Problem LIMIT 5
"""

ABOVE_AVERAGE_AGENCIES_SQL = """
WITH g AS (SELECT strip_accents(lower(rtrim(agency_code, ' '))) AS k, COUNT(*) AS n FROM servicerequest GROUP BY 1)
SELECT a.agency_code AS AgencyCode, a.agency_name AS AgencyName, g.n::BIGINT AS TotalRequests
FROM g JOIN agency a ON strip_accents(lower(rtrim(a.agency_code, ' '))) = g.k
WHERE g.n * (SELECT COUNT(*) FROM g) > (SELECT SUM(n) FROM g)
ORDER BY TotalRequests DESC
"""

MONTH_OVER_MONTH_SQL = """
WITH m AS (SELECT CAST(month(created_date) AS INTEGER) AS RequestMonth, COUNT(*) AS n FROM servicerequest
           WHERE created_date >= TIMESTAMP '2020-01-01 00:00:00' AND created_date < TIMESTAMP '2021-01-01 00:00:00'
           GROUP BY 1)
SELECT a.RequestMonth, a.n::BIGINT AS TotalRequests, b.n::BIGINT AS PrevMonthRequests,
       (a.n - b.n)::BIGINT AS MonthOverMonthChange,
       CASE WHEN b.n IS NULL THEN NULL ELSE
         ((CASE WHEN a.n - b.n < 0 THEN -1 ELSE 1 END) * ((2 * 10 * 100 * abs(a.n - b.n) + b.n) // (2 * b.n)) / 10.0)::DOUBLE
       END AS PctChange
FROM m a LEFT JOIN m b ON b.RequestMonth = a.RequestMonth - 1 ORDER BY a.RequestMonth
"""

_FIVE_BOROUGH_COUNTS_SQL = """
WITH j AS (SELECT l.borough AS b, c.problem AS p{year}
           FROM servicerequest s JOIN incident_location l ON s.location_id = l.location_id
           JOIN problemcategory c ON s.category_id = c.category_id
           WHERE strip_accents(lower(rtrim(l.borough, ' '))) IN ('brooklyn', 'queens', 'bronx', 'manhattan', 'staten island')),
     g AS (SELECT {year_key}MIN(b) AS Borough, MIN(p) AS Problem, COUNT(*)::BIGINT AS TotalRequests
           FROM j GROUP BY {year_key}strip_accents(lower(rtrim(b, ' '))), strip_accents(lower(rtrim(p, ' '))))
"""

TOP_PROBLEMS_BY_BOROUGH_SQL = _FIVE_BOROUGH_COUNTS_SQL.format(year="", year_key="") + """
SELECT a.Borough, a.Problem, a.TotalRequests, COUNT(*)::BIGINT AS RankInBorough
FROM g a JOIN g b ON strip_accents(lower(rtrim(a.Borough, ' '))) = strip_accents(lower(rtrim(b.Borough, ' ')))
 AND b.TotalRequests >= a.TotalRequests
GROUP BY a.Borough, a.Problem, a.TotalRequests HAVING COUNT(*) <= 3
"""

PROBLEM_RANK_BY_BOROUGH_SQL = _FIVE_BOROUGH_COUNTS_SQL.format(year="", year_key="") + """
SELECT * FROM (
  SELECT Borough, Problem, TotalRequests,
         CAST(DENSE_RANK() OVER (PARTITION BY strip_accents(lower(rtrim(Borough, ' '))) ORDER BY TotalRequests DESC) AS INTEGER)
           AS ComplaintRank
  FROM g) WHERE ComplaintRank <= 3
"""

TOP_PROBLEMS_BY_BOROUGH_AND_YEAR_SQL = _FIVE_BOROUGH_COUNTS_SQL.format(
    year=", CAST(year(s.created_date) AS INTEGER) AS RequestYear", year_key="RequestYear, "
) + """
SELECT a.RequestYear, a.Borough, a.Problem, a.TotalRequests, COUNT(*)::BIGINT AS RankInBorough
FROM g a JOIN g b ON a.RequestYear = b.RequestYear
 AND strip_accents(lower(rtrim(a.Borough, ' '))) = strip_accents(lower(rtrim(b.Borough, ' ')))
 AND b.TotalRequests >= a.TotalRequests
GROUP BY a.RequestYear, a.Borough, a.Problem, a.TotalRequests HAVING COUNT(*) <= 3
"""

_CLOSURE_FIGURES_SQL = """
       (((2 * 10 * s + 60 * n) // (2 * 60 * n)) / 10.0)::DOUBLE AS AvgHoursToClose,
       (((2 * 10 * mx + 1440) // (2 * 1440)) / 10.0)::DOUBLE AS MaxDaysToClose
"""

RESOLUTION_TIME_BY_BOROUGH_SQL = """
WITH r AS (SELECT COALESCE(l.borough, 'Unknown') AS b, date_sub('minute', s.created_date, s.closed_date) AS m
           FROM servicerequest s LEFT JOIN incident_location l ON s.location_id = l.location_id
           WHERE s.closed_date IS NOT NULL AND s.closed_date >= s.created_date),
     g AS (SELECT MIN(b) AS Borough, COUNT(*) AS n, SUM(m) AS s, MAX(m) AS mx FROM r
           GROUP BY strip_accents(lower(rtrim(b, ' '))))
SELECT Borough, n::BIGINT AS ClosedRequests,""" + _CLOSURE_FIGURES_SQL + """
FROM g WHERE n >= 1000 ORDER BY AvgHoursToClose DESC
"""

RESOLUTION_TIME_BY_PROBLEM_SQL = """
WITH r AS (SELECT c.problem AS p, date_sub('minute', s.created_date, s.closed_date) AS m
           FROM servicerequest s JOIN problemcategory c ON s.category_id = c.category_id
           WHERE s.closed_date IS NOT NULL AND s.closed_date >= s.created_date),
     g AS (SELECT MIN(p) AS Problem, COUNT(*) AS n, SUM(m) AS s, MAX(m) AS mx FROM r
           GROUP BY strip_accents(lower(rtrim(p, ' '))))
SELECT Problem, n::BIGINT AS ClosedRequests,""" + _CLOSURE_FIGURES_SQL + """
FROM g WHERE n >= 1000 ORDER BY AvgHoursToClose DESC
"""

CHANNEL_BY_AGENCY_SQL = """
WITH r AS (SELECT a.agency_code AS AgencyCode, a.agency_name AS AgencyName,
                  CASE WHEN s.submission_channel IS NULL OR trim(s.submission_channel, ' ') = '' THEN 'Unknown'
                       ELSE trim(s.submission_channel, ' ') END AS ch
           FROM servicerequest s JOIN agency a
             ON strip_accents(lower(rtrim(s.agency_code, ' '))) = strip_accents(lower(rtrim(a.agency_code, ' ')))),
     g AS (SELECT AgencyCode, AgencyName, MIN(ch) AS SubmissionChannel, COUNT(*) AS n FROM r
           GROUP BY AgencyCode, AgencyName, strip_accents(lower(rtrim(ch, ' '))))
SELECT AgencyCode, AgencyName, SubmissionChannel, n::BIGINT AS TotalRequests,
       (((2 * 100 * 100 * n + t) // (2 * t)) / 100.0)::DOUBLE AS PctOfAgencyRequests
FROM (SELECT *, SUM(n) OVER (PARTITION BY AgencyCode, AgencyName) AS t FROM g)
"""

MONTHLY_REQUESTS_BY_BOROUGH_SQL = """
WITH r AS (SELECT CAST(year(s.created_date) AS INTEGER) AS y, CAST(month(s.created_date) AS INTEGER) AS mo,
                  COALESCE(l.borough, 'Unknown') AS b
           FROM servicerequest s LEFT JOIN incident_location l ON s.location_id = l.location_id)
SELECT y AS RequestYear, mo AS RequestMonth, MIN(b) AS Borough, COUNT(*)::BIGINT AS TotalRequests
FROM r GROUP BY y, mo, strip_accents(lower(rtrim(b, ' ')))
"""

OPEN_BACKLOG_BY_AGENCY_SQL = """
SELECT MIN(agency_code) AS AgencyCode, COUNT(*)::BIGINT AS OpenRequests, MIN(created_date) AS OldestCreatedDate
FROM servicerequest WHERE closed_date IS NULL GROUP BY strip_accents(lower(rtrim(agency_code, ' ')))
"""

AGENCY_SCORECARD_SQL = """
WITH r AS (SELECT a.agency_code, a.agency_name, s.request_id, s.created_date, s.closed_date
           FROM agency a LEFT JOIN servicerequest s
             ON strip_accents(lower(rtrim(s.agency_code, ' '))) = strip_accents(lower(rtrim(a.agency_code, ' '))))
SELECT agency_code AS AgencyCode, agency_name AS AgencyName,
       COUNT(created_date)::BIGINT AS TotalRequests,
       SUM(CASE WHEN created_date IS NOT NULL AND closed_date IS NULL THEN 1 ELSE 0 END)::BIGINT AS MissingClosedDate,
       SUM(CASE WHEN closed_date < created_date THEN 1 ELSE 0 END)::BIGINT AS ClosedBeforeCreated,
       SUM(CASE WHEN closed_date >= created_date THEN 1 ELSE 0 END)::BIGINT AS ClosedRequests,
       CASE WHEN SUM(CASE WHEN closed_date >= created_date THEN 1 ELSE 0 END) = 0 THEN NULL ELSE
         ((2 * 10 * SUM(CASE WHEN closed_date >= created_date THEN date_sub('minute', created_date, closed_date) END)
           + 60 * SUM(CASE WHEN closed_date >= created_date THEN 1 ELSE 0 END))
          // (2 * 60 * SUM(CASE WHEN closed_date >= created_date THEN 1 ELSE 0 END)) / 10.0)::DOUBLE END AS AvgHoursToClose
FROM r GROUP BY agency_code, agency_name
"""

REQUESTS_BY_YEAR_AND_AGENCY_SQL = """
SELECT CAST(year(created_date) AS INTEGER) AS RequestYear, MIN(agency_code) AS AgencyCode, COUNT(*)::BIGINT AS TotalRequests
FROM servicerequest GROUP BY 1, strip_accents(lower(rtrim(agency_code, ' ')))
"""

CLOSURE_ANOMALIES_SQL = """
SELECT request_id AS RequestID, agency_code AS AgencyCode, created_date AS CreatedDate, closed_date AS ClosedDate,
       date_sub('minute', closed_date, created_date)::BIGINT AS MinutesEarly
FROM servicerequest WHERE closed_date < created_date
"""

JOINED_SAMPLE_SQL = """
SELECT s.request_id AS RequestID, a.agency_name AS AgencyName, c.problem AS Problem, c.problem_detail AS ProblemDetail,
       l.borough AS Borough, l.city AS City, s.created_date AS CreatedDate, s.status AS Status
FROM servicerequest s
LEFT JOIN agency a ON strip_accents(lower(rtrim(a.agency_code, ' '))) = strip_accents(lower(rtrim(s.agency_code, ' ')))
LEFT JOIN problemcategory c ON c.category_id = s.category_id
LEFT JOIN incident_location l ON l.location_id = s.location_id
ORDER BY s.request_id LIMIT 10
"""

BUSIEST_LOCATIONS_SQL = """
WITH c AS (SELECT location_id, COUNT(*) AS n FROM servicerequest WHERE location_id IS NOT NULL GROUP BY 1
           ORDER BY n DESC, location_id LIMIT 10)
SELECT c.location_id AS LocationID, l.incident_address AS IncidentAddress, l.borough AS Borough, c.n::BIGINT AS TotalRequests
FROM c LEFT JOIN incident_location l ON l.location_id = c.location_id
"""

CLOSURE_RATE_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(year(created_date) AS INTEGER) AS RequestYear, CAST(month(created_date) AS INTEGER) AS RequestMonth,
                  COUNT(*) AS n, SUM(CASE WHEN closed_date >= created_date THEN 1 ELSE 0 END) AS c
           FROM servicerequest GROUP BY 1, 2)
SELECT RequestYear, RequestMonth, n::BIGINT AS TotalRequests, c::BIGINT AS ClosedRequests,
       (((2 * 10 * 100 * c + n) // (2 * n)) / 10.0)::DOUBLE AS PctClosed
FROM m
"""
