"""Turning staged text into a typed request batch and checking it against the stored model.

The DataFrame-level functions here (``type_requests``, ``find_new_*``,
``match_members``, ``fact_rows`` and the guards) are the steps of
one load batch; the loader in :mod:`cityline.plans.loader` chains them. The
``(spark, tables)`` functions run one step over the whole extract as a job.

Natural keys compare text ignoring case, accents and trailing spaces, with NULL
equal to NULL; joins on them are equi-joins on collated keys, which Spark plans
as hash or sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    DIGITS_PATTERN,
    blank_to_null,
    folded,
    is_blank,
    key_to_bigint,
    parse_coordinate,
    parse_wallclock,
    trim_spaces,
)
from ..operators.grouping import fold_groups
from ..operators.keys import assign_surrogate_ids, natural_key_match
from ..schema import CATEGORY_KEY, LENGTH_LIMITS, LOCATION_KEY, RESOLUTION_BYTE_LIMIT, TYPED_COLUMNS
from ..session import ensure_checkpoint_dir, keep_methods_compiled, write_and_read
from ..sources.catalog import Tables, as_tables

# The one agency name fixed by rule: code DHS always carries this name.
STANDARD_AGENCY_NAMES = {"DHS": "Department of Homeless Services"}

LOCATION_COLUMNS = {
    "IncidentAddress": "incident_address",
    "City": "city",
    "Borough": "borough",
    "IncidentZip": "incident_zip",
    "Latitude": "latitude",
    "Longitude": "longitude",
}
CATEGORY_COLUMNS = {"Problem": "problem", "ProblemDetail": "problem_detail"}
FACT_COLUMNS = (
    "RequestID",
    "AgencyCode",
    "CategoryID",
    "LocationID",
    "CreatedDate",
    "ClosedDate",
    "Status",
    "SubmissionChannel",
    "LocationType",
    "ResolutionDescription",
)


# --------------------------------------------------------------------------- typing


def _typed_exprs() -> list[tuple[str, Column]]:
    key = trim_spaces("unique_key")
    return [
        ("SourceKey", key),
        ("RequestID", key_to_bigint(key)),
        ("AgencyCode", trim_spaces("agency")),
        ("AgencyName", trim_spaces("agency_name")),
        ("Problem", trim_spaces("problem")),
        ("ProblemDetail", blank_to_null("problem_detail")),
        ("IncidentAddress", blank_to_null("incident_address")),
        ("City", blank_to_null("city")),
        ("Borough", blank_to_null("borough")),
        ("IncidentZip", blank_to_null("incident_zip")),
        ("Latitude", parse_coordinate("latitude")),
        ("Longitude", parse_coordinate("longitude")),
        ("CreatedDate", parse_wallclock("created_date")),
        ("ClosedDate", parse_wallclock("closed_date")),
        ("Status", blank_to_null("status")),
        ("SubmissionChannel", blank_to_null("open_data_channel_type")),
        ("LocationType", blank_to_null("location_type")),
        ("ResolutionDescription", blank_to_null("resolution_description")),
    ]


def type_requests(stg: DataFrame) -> DataFrame:
    """Staging text to the typed, still denormalized batch (one row per staged row).

    Text is trimmed of spaces; optional text turns blank into NULL; the key becomes
    a BIGINT when it is 1 to 18 digits; coordinates round half away from zero to
    nine places; dates parse as wall-clock TIMESTAMP_NTZ when valid, else NULL.
    """
    return stg.select(*[e.alias(n) for n, e in _typed_exprs()])


def loadable_rows(typed: DataFrame) -> DataFrame:
    """Rows a batch considers: a non-blank key (a blank key never loads)."""
    return typed.where(F.col("SourceKey") != F.lit(""))


def standard_agency_name(code: Column | str, name: Column | str) -> Column:
    """The agency name after the fixed-name rule (DHS), otherwise unchanged."""
    code_c = F.col(code) if isinstance(code, str) else code
    name_c = F.col(name) if isinstance(name, str) else name
    out = name_c
    for fixed_code, fixed_name in STANDARD_AGENCY_NAMES.items():
        out = F.when(folded(code_c) == folded(F.lit(fixed_code)), F.lit(fixed_name)).otherwise(out)
    return out


def standardized_batch(batch: DataFrame) -> DataFrame:
    return batch.withColumn("AgencyName", standard_agency_name("AgencyCode", "AgencyName"))


# --------------------------------------------------------------------------- row guards


def roundtrip_violation() -> Column:
    """The key is not plain digits, did not convert, or does not print back unchanged ('007')."""
    key = F.col("SourceKey")
    rid = F.col("RequestID")
    return ~key.rlike(DIGITS_PATTERN) | rid.isNull() | (rid.cast("string") != key)


def constraint_checks(with_source: DataFrame) -> list[tuple[str, str, Column]]:
    """(Rule, ColumnName, per-row predicate) for every column constraint of the model.

    ``with_source`` carries the typed columns plus ``src_<Column>`` trimmed source
    text for the converted columns (see :func:`typed_with_source`).
    """
    checks: list[tuple[str, str, Column]] = []
    for c in ("RequestID", "AgencyCode", "AgencyName", "Problem", "CreatedDate"):
        checks.append(("not_null", c, F.col(c).isNull()))
    for c, limit in LENGTH_LIMITS:
        checks.append(("max_length", c, F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))))
    checks.append(
        (
            "max_length",
            "ResolutionDescription",
            F.coalesce(F.octet_length("ResolutionDescription") > F.lit(RESOLUTION_BYTE_LIMIT), F.lit(False)),
        )
    )
    for c in ("RequestID", "Latitude", "Longitude", "CreatedDate", "ClosedDate"):
        src = F.col(f"src_{c}")
        checks.append(("conversion", c, ~is_blank(src) & F.col(c).isNull()))
    return checks


def breaks_row_rule(with_source: DataFrame) -> Column:
    """Whether a row of :func:`typed_with_source` breaks the key round trip or any column constraint."""
    broken = roundtrip_violation()
    for _, _, pred in constraint_checks(with_source):
        broken = broken | pred
    return F.coalesce(broken, F.lit(False))


def typed_with_source(stg: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows with non-blank keys, plus ``src_<Column>`` trimmed source text of converted columns.

    ``carry`` names input columns passed through unchanged (such as a row id).
    """
    keep_methods_compiled(stg.sparkSession)  # parsing all columns makes one large method
    sources = {
        "src_RequestID": "unique_key",
        "src_Latitude": "latitude",
        "src_Longitude": "longitude",
        "src_CreatedDate": "created_date",
        "src_ClosedDate": "closed_date",
    }
    typed = stg.select(
        *[e.alias(n) for n, e in _typed_exprs()],
        *[trim_spaces(c).alias(n) for n, c in sources.items()],
        *carry,
    )
    return loadable_rows(typed)


def count_constraint_violations(with_source: DataFrame) -> DataFrame:
    """(Rule, ColumnName, Violations) for every constraint, zeros included (24 rows)."""
    checks = constraint_checks(with_source)
    aggs = [F.count(F.when(pred, F.lit(1))).alias(f"c{i}") for i, (_, _, pred) in enumerate(checks)]
    dup = (
        with_source.where(F.col("RequestID").isNotNull())
        .groupBy("RequestID")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("dup"))
    )
    wide = with_source.agg(*aggs).crossJoin(dup)
    rows = [
        F.struct(F.lit(rule).alias("Rule"), F.lit(column).alias("ColumnName"), F.col(f"c{i}").alias("Violations"))
        for i, (rule, column, _) in enumerate(checks)
    ]
    rows.append(
        F.struct(F.lit("duplicate_key").alias("Rule"), F.lit("RequestID").alias("ColumnName"), F.col("dup").alias("Violations"))
    )
    return wide.select(F.inline(F.array(*rows)))


def find_agency_conflicts(batch_pairs: DataFrame, agency: DataFrame) -> DataFrame:
    """Codes that would carry two or more names once batch pairs join the stored dimension.

    ``batch_pairs`` has AgencyCode and AgencyName after the fixed-name rule. One row
    per conflicting code and each of its names, each shown by its smallest spelling.
    """
    stored = agency.select(
        F.col("agency_code").alias("AgencyCode"),
        standard_agency_name("agency_code", "agency_name").alias("AgencyName"),
    )
    # A missing (NULL) name is no name at all; a NULL code still groups like any code.
    pairs = batch_pairs.select("AgencyCode", "AgencyName").distinct().unionByName(stored)
    pairs = pairs.where(F.col("AgencyName").isNotNull())
    names = pairs.groupBy(folded("AgencyCode").alias("fc"), folded("AgencyName").alias("fn")).agg(
        F.min("AgencyCode").alias("code_min"), F.min("AgencyName").alias("AgencyName")
    )
    # Windows run per folded code over that code's few names.
    per_code = Window.partitionBy("fc")
    ranked = names.withColumn("n_names", F.count(F.lit(1)).over(per_code)).withColumn(
        "AgencyCode", F.min("code_min").over(per_code)
    )
    return ranked.where(F.col("n_names") >= 2).select("AgencyCode", "AgencyName")


# --------------------------------------------------------------------------- new members


def find_new_agencies(batch: DataFrame, agency: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs of the batch whose code is not stored yet."""
    pairs = standardized_batch(batch).select("AgencyCode", "AgencyName").distinct()
    pairs = fold_groups(pairs, ["AgencyCode", "AgencyName"], [], tuple_min=True)
    stored = agency.select(F.col("agency_code"))
    return pairs.join(stored, folded(pairs["AgencyCode"]) == folded(stored["agency_code"]), "left_anti")


def find_new_members(batch: DataFrame, stored: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct natural-key tuples of the batch that equal no stored tuple (null-safe, folded text)."""
    keys = list(columns)
    text_keys = [k for k in keys if k not in ("Latitude", "Longitude")]
    exact_keys = [k for k in keys if k in ("Latitude", "Longitude")]
    tuples = _fold_tuple(batch.select(*keys).distinct(), keys, text_keys, exact_keys)
    stored_keys = stored.select(*[F.col(v).alias(f"s_{k}") for k, v in columns.items()])
    cond = natural_key_match(tuples, stored_keys, keys, {k: f"s_{k}" for k in keys}, exact_keys)
    return tuples.join(stored_keys, cond, "left_anti").select(*keys)


def _fold_tuple(df: DataFrame, keys: list[str], text_keys: list[str], exact_keys: list[str]) -> DataFrame:
    """Group equal tuples and show each by its column-by-column smallest spelling."""
    group = [folded(k).alias(f"__f_{k}") if k in text_keys else F.col(k).alias(f"__f_{k}") for k in keys]
    shown = F.min(F.struct(*[F.col(k) for k in keys])).alias("__shown")
    out = df.groupBy(*group).agg(shown)
    return out.select(*[F.col(f"__shown.{k}").alias(k) for k in keys])


def find_new_categories(batch: DataFrame, problemcategory: DataFrame) -> DataFrame:
    return find_new_members(batch, problemcategory, CATEGORY_COLUMNS)


def find_new_locations(batch: DataFrame, incident_location: DataFrame) -> DataFrame:
    return find_new_members(batch, incident_location, LOCATION_COLUMNS)


def max_id(stored: DataFrame, id_col: str) -> DataFrame:
    """One-row frame with the largest stored ID (0 when empty)."""
    return stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("start_after"))


# --------------------------------------------------------------------------- fact rows


def unstored_requests(batch: DataFrame, servicerequest: DataFrame) -> DataFrame:
    """Batch rows with a RequestID that is not stored yet (repeats kept)."""
    stored = servicerequest.select(F.col("request_id"))
    with_id = batch.where(F.col("RequestID").isNotNull())
    return with_id.join(stored, with_id["RequestID"] == stored["request_id"], "left_anti")


def match_members(
    batch: DataFrame, stored: DataFrame, id_col: str, out_id: str, columns: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Match the batch's distinct natural-key tuples with a stored dimension once; what matches nothing gets a new ID.

    Returns ``lookup``, one row for each tuple as the batch spells it with the array ``ids`` of
    all members that hold its natural key, and ``new``, the new members with their IDs, each shown by its
    smallest spelling. Text compares folded, decimals exactly, and NULL equals NULL.
    """
    keys = list(columns)
    exact = [k for k in keys if k in ("Latitude", "Longitude")]
    text = [k for k in keys if k not in exact]
    raw = batch.select(*keys).distinct()
    dim = stored.select(F.col(id_col).alias("__id"), *[F.col(v).alias(f"s_{k}") for k, v in columns.items()])
    cond = natural_key_match(raw, dim, keys, {k: f"s_{k}" for k in keys}, exact)
    ids = F.collect_list("__id").alias("ids")  # the few copies of one stored natural key
    matched = raw.join(dim, cond, "left").groupBy(*keys).agg(ids).checkpoint(eager=True)
    unmatched = matched.where(F.size("ids") == 0).select(*keys)
    new = assign_surrogate_ids(_fold_tuple(unmatched, keys, text, exact), max_id(stored, id_col), out_id, keys)
    members = new.select(out_id, *[F.col(k).alias(f"s_{k}") for k in keys])
    found = unmatched.join(members, natural_key_match(unmatched, members, keys, {k: f"s_{k}" for k in keys}, exact))
    lookup = matched.where(F.size("ids") > 0).unionByName(found.select(*keys, F.array(out_id).alias("ids")))
    return lookup, new


def match_members_by_first_use(
    rows: DataFrame, stored: DataFrame, id_col: str, out_id: str, columns: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """:func:`match_members` for rows that are loaded in the order of their ``SourceKey``, a part at a time.

    ``new`` also has ``since``, the first key that uses a member. New members are numbered in that order and spelled as
    that key's row has them, so what is stored for one part does not depend on the rows after it.
    """
    keys = list(columns)
    exact = [k for k in keys if k in ("Latitude", "Longitude")]
    dim = stored.select(F.col(id_col).alias("__id"), *[F.col(v).alias(f"s_{k}") for k, v in columns.items()])
    raw = rows.groupBy(*keys).agg(F.min("SourceKey").alias("since"))
    found = raw.join(dim, natural_key_match(raw, dim, keys, {k: f"s_{k}" for k in keys}, exact), "left")
    matched = write_and_read(found.groupBy(*keys, "since").agg(F.collect_list("__id").alias("ids")), "matched-members")
    unmatched = matched.where(F.size("ids") == 0)
    group = [(F.col(k) if k in exact else folded(k)).alias(f"f_{k}") for k in keys]
    first = unmatched.groupBy(*group).agg(F.min(F.struct("since", *keys)).alias("first")).select("first.*")
    new = write_and_read(assign_surrogate_ids(first, max_id(stored, id_col), out_id, ["since", *keys]), "new-members")
    members = new.select(out_id, *[F.col(k).alias(f"s_{k}") for k in keys])
    named = unmatched.join(members, natural_key_match(unmatched, members, keys, {k: f"s_{k}" for k in keys}, exact))
    lookup = matched.where(F.size("ids") > 0).select(*keys, "ids").unionByName(named.select(*keys, F.array(out_id).alias("ids")))
    return lookup, new


def with_member_ids(rows: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """Batch rows with ``CategoryIDs`` and ``LocationIDs``, the matching members; NULL where there is none.

    The lookups of :func:`match_members` hold every tuple once, so no row is lost or repeated here.
    """
    for lookup, columns, ids in ((categories, CATEGORY_COLUMNS, "CategoryIDs"), (locations, LOCATION_COLUMNS, "LocationIDs")):
        named = lookup.select(*[F.col(k).alias(f"member_{k}") for k in columns], F.col("ids").alias(ids))
        same = [F.col(k).eqNullSafe(F.col(f"member_{k}")) for k in columns]
        rows = rows.join(named, same, "left").drop(*[f"member_{k}" for k in columns])
    return rows


def mapped_count() -> Column:
    """Fact rows that a row of :func:`with_member_ids` stands for: one for each pair of matching members."""
    return F.coalesce(F.size("CategoryIDs") * F.size("LocationIDs"), F.lit(0)).cast("bigint")


def fact_rows(mapped: DataFrame) -> DataFrame:
    """Fact rows, one for each pair of a matching category and a matching location."""
    pairs = mapped.withColumn("CategoryID", F.explode("CategoryIDs")).withColumn("LocationID", F.explode("LocationIDs"))
    return pairs.select(*FACT_COLUMNS)


# --------------------------------------------------------------------------- jobs over the whole extract


def _batch(t: Tables) -> DataFrame:
    return loadable_rows(type_requests(t.request_extract))


def typed_requests(spark: SparkSession, tables) -> DataFrame:
    """The typed, still denormalized request rows of the whole extract."""
    return type_requests(as_tables(spark, tables).request_extract)


def standardize_agency_names(spark: SparkSession, tables) -> DataFrame:
    """The agency dimension rewritten, in a new folder, with the fixed agency name applied."""
    a = as_tables(spark, tables).agency
    named = a.select("agency_code", standard_agency_name("agency_code", "agency_name").alias("agency_name"))
    return write_and_read(named, "agency").select(F.col("agency_code").alias("AgencyCode"), F.col("agency_name").alias("AgencyName"))


def key_roundtrip_violations(spark: SparkSession, tables) -> DataFrame:
    """Batch rows whose key is not a plain unsigned number printing back unchanged."""
    return _batch(as_tables(spark, tables)).where(roundtrip_violation()).select("SourceKey", "RequestID")


def constraint_violations(spark: SparkSession, tables) -> DataFrame:
    """Per rule and column, batch values the model's column constraints would reject."""
    return count_constraint_violations(typed_with_source(as_tables(spark, tables).request_extract))


def new_agencies(spark: SparkSession, tables) -> DataFrame:
    t = as_tables(spark, tables)
    return find_new_agencies(_batch(t), t.agency)


def agency_name_conflicts(spark: SparkSession, tables) -> DataFrame:
    t = as_tables(spark, tables)
    return find_agency_conflicts(standardized_batch(_batch(t)), t.agency)


def new_categories(spark: SparkSession, tables) -> DataFrame:
    t = as_tables(spark, tables)
    return find_new_categories(_batch(t), t.problemcategory)


def new_locations(spark: SparkSession, tables) -> DataFrame:
    t = as_tables(spark, tables)
    return find_new_locations(_batch(t), t.incident_location)


def assign_category_ids(spark: SparkSession, tables) -> DataFrame:
    """New category members with fresh IDs, written as an addition to the stored dimension.

    The addition has the stored table's columns, so reading both folders gives the extended dimension.
    """
    t = as_tables(spark, tables)
    new = find_new_categories(_batch(t), t.problemcategory)
    new = assign_surrogate_ids(new, max_id(t.problemcategory, "category_id"), "CategoryID", list(CATEGORY_KEY))
    stored = write_and_read(new.select(F.col("CategoryID").alias("category_id"), *[F.col(k).alias(v) for k, v in CATEGORY_COLUMNS.items()]), "problemcategory")
    return stored.select(F.col("category_id").alias("CategoryID"), *[F.col(v).alias(k) for k, v in CATEGORY_COLUMNS.items()])


def new_request_count(spark: SparkSession, tables) -> DataFrame:
    """Batch rows whose request is not stored yet: what the batch should insert."""
    t = as_tables(spark, tables)
    return unstored_requests(_batch(t), t.servicerequest).agg(F.count(F.lit(1)).alias("ExpectedRequests"))


def map_new_requests(spark: SparkSession, t: Tables, batch: DataFrame) -> DataFrame:
    """The batch's unstored requests with the members they belong to (see :func:`with_member_ids`)."""
    ensure_checkpoint_dir(spark)
    batch = batch.checkpoint(eager=True)  # read by both lookups and the requests
    categories, _ = match_members(batch, t.problemcategory, "category_id", "CategoryID", CATEGORY_COLUMNS)
    locations, _ = match_members(batch, t.incident_location, "location_id", "LocationID", LOCATION_COLUMNS)
    return with_member_ids(unstored_requests(batch, t.servicerequest), categories, locations)


def new_requests(spark: SparkSession, tables) -> DataFrame:
    """Fact rows for the batch's unstored requests, with IDs looked up by natural key."""
    t = as_tables(spark, tables)
    return fact_rows(map_new_requests(spark, t, _batch(t)))


def mapping_count_check(spark: SparkSession, tables) -> DataFrame:
    """Expected against mapped request counts; a difference aborts a batch."""
    t = as_tables(spark, tables)
    return map_new_requests(spark, t, _batch(t)).agg(
        F.count(F.lit(1)).alias("ExpectedRequests"), F.coalesce(F.sum(mapped_count()), F.lit(0)).alias("InsertedRequests")
    )


def changed_request_report(spark: SparkSession, tables) -> DataFrame:
    """Stored requests whose staged version now has another status or closed date."""
    t = as_tables(spark, tables)
    staged = type_requests(t.request_extract).where(F.col("RequestID").isNotNull())
    staged = staged.select("RequestID", F.col("Status").alias("StagedStatus"), F.col("ClosedDate").alias("StagedClosedDate"))
    stored = t.servicerequest.select(
        "request_id", F.col("status").alias("StoredStatus"), F.col("closed_date").alias("StoredClosedDate")
    )
    pairs = staged.join(stored, staged["RequestID"] == stored["request_id"], "inner")
    changed = pairs.where(
        ~folded("StoredStatus").eqNullSafe(folded("StagedStatus"))
        | ~F.col("StoredClosedDate").eqNullSafe(F.col("StagedClosedDate"))
    )
    return changed.select(
        "RequestID", "StoredStatus", "StagedStatus", "StoredClosedDate", "StagedClosedDate"
    ).distinct()


# --------------------------------------------------------------------------- reference SQL


def _fold_sql(x: str) -> str:
    return f"strip_accents(lower(rtrim({x}, ' ')))"


def _blank_null_sql(c: str) -> str:
    return f"NULLIF(trim({c}, ' '), '')"


_DATE_OK_SQL = (
    "regexp_full_match(trim({c}, ' '), '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[1-9][0-9]{{3}} "
    "(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] ([AaPp][Mm])')"
)


def _date_sql(c: str) -> str:
    t = f"trim({c}, ' ')"
    ok = _DATE_OK_SQL.format(c=c)
    cal = (
        f"TRY_CAST(substr({t}, 4, 2) AS INTEGER) <= day(last_day(make_date(TRY_CAST(substr({t}, 7, 4) AS INTEGER), "
        f"TRY_CAST(substr({t}, 1, 2) AS INTEGER), 1)))"
    )
    return f"CASE WHEN {ok} AND {cal} THEN strptime(upper({t}), '%m/%d/%Y %I:%M:%S %p') END"


def _coord_sql(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]{{1,3}}([.][0-9]{{1,20}})?') "
        f"THEN TRY_CAST(round(CAST({t} AS DECIMAL(38,20)), 9) AS DECIMAL(12,9)) END"
    )


TYPED_CTE_SQL = f"""
typed AS (
  SELECT trim(unique_key, ' ') AS SourceKey,
         CASE WHEN regexp_full_match(trim(unique_key, ' '), '[0-9]{{1,18}}') THEN CAST(trim(unique_key, ' ') AS BIGINT) END AS RequestID,
         trim(agency, ' ') AS AgencyCode, trim(agency_name, ' ') AS AgencyName, trim(problem, ' ') AS Problem,
         {_blank_null_sql('problem_detail')} AS ProblemDetail, {_blank_null_sql('incident_address')} AS IncidentAddress,
         {_blank_null_sql('city')} AS City, {_blank_null_sql('borough')} AS Borough, {_blank_null_sql('incident_zip')} AS IncidentZip,
         {_coord_sql('latitude')} AS Latitude, {_coord_sql('longitude')} AS Longitude,
         {_date_sql('created_date')} AS CreatedDate, {_date_sql('closed_date')} AS ClosedDate,
         {_blank_null_sql('status')} AS Status, {_blank_null_sql('open_data_channel_type')} AS SubmissionChannel,
         {_blank_null_sql('location_type')} AS LocationType, {_blank_null_sql('resolution_description')} AS ResolutionDescription,
         trim(unique_key, ' ') AS src_RequestID, trim(latitude, ' ') AS src_Latitude, trim(longitude, ' ') AS src_Longitude,
         trim(created_date, ' ') AS src_CreatedDate, trim(closed_date, ' ') AS src_ClosedDate
  FROM request_extract),
batch AS (SELECT * FROM typed WHERE SourceKey <> '')"""

_DHS_SQL = "CASE WHEN {f} = 'dhs' THEN 'Department of Homeless Services' ELSE {n} END"

TYPED_REQUESTS_SQL = f"WITH {TYPED_CTE_SQL} SELECT " + ", ".join(TYPED_COLUMNS) + " FROM typed"

STANDARDIZE_AGENCY_NAMES_SQL = (
    "SELECT agency_code AS AgencyCode, "
    + _DHS_SQL.format(f=_fold_sql("agency_code"), n="agency_name")
    + " AS AgencyName FROM agency"
)

KEY_ROUNDTRIP_VIOLATIONS_SQL = f"""WITH {TYPED_CTE_SQL}
SELECT SourceKey, RequestID FROM batch
WHERE NOT regexp_full_match(SourceKey, '[0-9]+') OR RequestID IS NULL OR CAST(RequestID AS VARCHAR) <> SourceKey
"""

NEW_AGENCIES_SQL = f"""WITH {TYPED_CTE_SQL},
p AS (SELECT DISTINCT AgencyCode, {_DHS_SQL.format(f=_fold_sql('AgencyCode'), n='AgencyName')} AS AgencyName FROM batch),
g AS (SELECT min(struct_pack(c := AgencyCode, n := AgencyName)) AS s FROM p
      GROUP BY {_fold_sql('AgencyCode')}, {_fold_sql('AgencyName')})
SELECT s.c AS AgencyCode, s.n AS AgencyName FROM g
WHERE NOT EXISTS (SELECT 1 FROM agency a WHERE {_fold_sql('a.agency_code')} = {_fold_sql('s.c')})
"""

AGENCY_NAME_CONFLICTS_SQL = f"""WITH {TYPED_CTE_SQL},
p AS (SELECT AgencyCode, {_DHS_SQL.format(f=_fold_sql('AgencyCode'), n='AgencyName')} AS AgencyName FROM batch
      UNION ALL SELECT agency_code, {_DHS_SQL.format(f=_fold_sql('agency_code'), n='agency_name')} FROM agency),
n AS (SELECT {_fold_sql('AgencyCode')} AS fc, MIN(AgencyCode) AS cmin, MIN(AgencyName) AS AgencyName FROM p
      WHERE AgencyName IS NOT NULL GROUP BY {_fold_sql('AgencyCode')}, {_fold_sql('AgencyName')}),
c AS (SELECT fc, MIN(cmin) AS AgencyCode FROM n GROUP BY fc HAVING COUNT(*) >= 2)
SELECT c.AgencyCode, n.AgencyName FROM n JOIN c ON n.fc IS NOT DISTINCT FROM c.fc
"""

_CAT_KEYS = ("Problem", "ProblemDetail")
_LOC_KEYS = ("IncidentAddress", "City", "Borough", "IncidentZip", "Latitude", "Longitude")
_SNAKE = {
    "Problem": "problem",
    "ProblemDetail": "problem_detail",
    "IncidentAddress": "incident_address",
    "City": "city",
    "Borough": "borough",
    "IncidentZip": "incident_zip",
    "Latitude": "latitude",
    "Longitude": "longitude",
}


def _key_expr(k: str, alias: str) -> str:
    return f"{alias}.{k}" if k in ("Latitude", "Longitude") else _fold_sql(f"{alias}.{k}")


def _new_members_sql(keys: tuple[str, ...], table: str) -> str:
    pack = ", ".join(f"{k} := {k}" for k in keys)
    group = ", ".join(k if k in ("Latitude", "Longitude") else _fold_sql(k) for k in keys)
    match = " AND ".join(
        f"{_key_expr(k, 'g')} IS NOT DISTINCT FROM "
        + (f"t.{_SNAKE[k]}" if k in ("Latitude", "Longitude") else _fold_sql(f"t.{_SNAKE[k]}"))
        for k in keys
    )
    shown = ", ".join(f"s.{k} AS {k}" for k in keys)
    return f"""(SELECT {', '.join(f'g.{k}' for k in keys)} FROM
  (SELECT {shown} FROM (SELECT min(struct_pack({pack})) AS s FROM (SELECT DISTINCT {', '.join(keys)} FROM batch) GROUP BY {group})) g
  WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match}))"""


NEW_CATEGORIES_SQL = f"WITH {TYPED_CTE_SQL} SELECT * FROM " + _new_members_sql(_CAT_KEYS, "problemcategory")
NEW_LOCATIONS_SQL = f"WITH {TYPED_CTE_SQL} SELECT * FROM " + _new_members_sql(_LOC_KEYS, "incident_location")


def _numbered_sql(keys: tuple[str, ...], table: str, id_col: str, stored_id: str) -> str:
    order = ", ".join(f"{k} NULLS FIRST" for k in keys)
    return (
        f"(SELECT (SELECT COALESCE(MAX({stored_id}), 0) FROM {table}) + ROW_NUMBER() OVER (ORDER BY {order}) AS {id_col}, "
        f"{', '.join(keys)} FROM {_new_members_sql(keys, table)})"
    )


ASSIGN_SURROGATE_IDS_SQL = (
    f"WITH {TYPED_CTE_SQL} SELECT CategoryID, Problem, ProblemDetail FROM "
    + _numbered_sql(_CAT_KEYS, "problemcategory", "CategoryID", "category_id")
)

NEW_REQUEST_COUNT_SQL = f"""WITH {TYPED_CTE_SQL}
SELECT COUNT(*)::BIGINT AS ExpectedRequests FROM batch b
WHERE b.RequestID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM servicerequest s WHERE s.request_id = b.RequestID)
"""


def _fact_rows_sql() -> str:
    cat_match = " AND ".join(f"{_fold_sql('b.' + k)} IS NOT DISTINCT FROM {_fold_sql('c.' + _SNAKE[k])}" for k in _CAT_KEYS)
    loc_match = " AND ".join(
        (f"b.{k} IS NOT DISTINCT FROM l.{_SNAKE[k]}" if k in ("Latitude", "Longitude")
         else f"{_fold_sql('b.' + k)} IS NOT DISTINCT FROM {_fold_sql('l.' + _SNAKE[k])}")
        for k in _LOC_KEYS
    )
    cats = (
        "(SELECT category_id, problem, problem_detail FROM problemcategory UNION ALL "
        "SELECT CategoryID, Problem, ProblemDetail FROM "
        + _numbered_sql(_CAT_KEYS, "problemcategory", "CategoryID", "category_id") + ")"
    )
    locs = (
        "(SELECT location_id, incident_address, city, borough, incident_zip, latitude, longitude FROM incident_location "
        "UNION ALL SELECT LocationID, IncidentAddress, City, Borough, IncidentZip, Latitude, Longitude FROM "
        + _numbered_sql(_LOC_KEYS, "incident_location", "LocationID", "location_id") + ")"
    )
    return f"""SELECT b.RequestID, b.AgencyCode, c.category_id AS CategoryID, l.location_id AS LocationID, b.CreatedDate,
       b.ClosedDate, b.Status, b.SubmissionChannel, b.LocationType, b.ResolutionDescription
FROM batch b JOIN {cats} c ON {cat_match} JOIN {locs} l ON {loc_match}
WHERE b.RequestID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM servicerequest s WHERE s.request_id = b.RequestID)"""


NEW_REQUESTS_SQL = f"WITH {TYPED_CTE_SQL} " + _fact_rows_sql()

MAPPING_COUNT_CHECK_SQL = f"""WITH {TYPED_CTE_SQL}
SELECT (SELECT COUNT(*) FROM batch b WHERE b.RequestID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM servicerequest s WHERE s.request_id = b.RequestID))::BIGINT AS ExpectedRequests,
       (SELECT COUNT(*) FROM ({_fact_rows_sql()}))::BIGINT AS InsertedRequests
"""


def _constraint_rows_sql() -> list[tuple[str, str, str]]:
    rows = [("not_null", c, f"{c} IS NULL") for c in ("RequestID", "AgencyCode", "AgencyName", "Problem", "CreatedDate")]
    rows += [("max_length", c, f"length({c}) > {limit}") for c, limit in LENGTH_LIMITS]
    rows.append(("max_length", "ResolutionDescription", f"octet_length(encode(ResolutionDescription)) > {RESOLUTION_BYTE_LIMIT}"))
    rows += [
        ("conversion", c, f"src_{c} IS NOT NULL AND src_{c} <> '' AND {c} IS NULL")
        for c in ("RequestID", "Latitude", "Longitude", "CreatedDate", "ClosedDate")
    ]
    return rows


CONSTRAINT_VIOLATIONS_SQL = f"WITH {TYPED_CTE_SQL} " + " UNION ALL ".join(
    f"SELECT '{rule}' AS Rule, '{col}' AS ColumnName, COUNT(CASE WHEN {pred} THEN 1 END)::BIGINT AS Violations FROM batch"
    for rule, col, pred in _constraint_rows_sql()
) + """ UNION ALL SELECT 'duplicate_key', 'RequestID', COALESCE(SUM(n), 0)::BIGINT FROM
  (SELECT COUNT(*) AS n FROM batch WHERE RequestID IS NOT NULL GROUP BY RequestID HAVING COUNT(*) > 1)"""

CHANGED_REQUEST_REPORT_SQL = f"""WITH {TYPED_CTE_SQL}
SELECT DISTINCT t.RequestID, s.status AS StoredStatus, t.Status AS StagedStatus,
       s.closed_date AS StoredClosedDate, t.ClosedDate AS StagedClosedDate
FROM typed t JOIN servicerequest s ON s.request_id = t.RequestID
WHERE {_fold_sql('t.Status')} IS DISTINCT FROM {_fold_sql('s.status')} OR t.ClosedDate IS DISTINCT FROM s.closed_date
"""
