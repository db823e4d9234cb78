"""Audits of the stored four-table model: orphans, declared keys against data, repeated natural keys.

The fact is reduced to one row per referenced key value before it meets a
dimension, so each check shuffles distinct keys with their counts rather than
request rows, and a hot agency or location costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import folded
from ..sources.catalog import Tables, as_tables

# The model's declared primary keys: (table, column); agency codes compare folded.
PRIMARY_KEYS = (
    ("agency", "agency_code"),
    ("problemcategory", "category_id"),
    ("incident_location", "location_id"),
    ("servicerequest", "request_id"),
)
# The request table's declared foreign keys: (column, constraint, referenced table, referenced column).
FOREIGN_KEYS = (
    ("agency_code", "servicerequest_ibfk_1", "agency", "agency_code"),
    ("category_id", "servicerequest_ibfk_2", "problemcategory", "category_id"),
    ("location_id", "servicerequest_ibfk_3", "incident_location", "location_id"),
)
LOCATION_NATURAL_KEY = ("incident_address", "city", "borough", "incident_zip", "latitude", "longitude")
LOCATION_TEXT = ("incident_address", "city", "borough", "incident_zip")


def _key(col: str) -> Column:
    """Key values as compared by the model: agency codes folded, IDs exact."""
    return folded(col) if col == "agency_code" else F.col(col)


def _reference_counts(t: Tables, column: str, ref_table: str, ref_column: str) -> DataFrame:
    """Request rows per referenced value, flagged when no parent row has that value."""
    per_value = t.servicerequest.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    parents = t.get(ref_table).select(_key(ref_column).alias("__parent")).distinct()
    joined = per_value.join(parents, _key(column) == F.col("__parent"), "left")
    return joined.select(column, "n", F.col("__parent").isNull().alias("unmatched"))


def _orphan_sum(counts: DataFrame, column: str, null_is_orphan: bool) -> Column:
    value_missing = F.col(column).isNull()
    orphan = (F.col("unmatched") & ~value_missing) | (value_missing if null_is_orphan else F.lit(False))
    return F.sum(F.when(orphan, F.col("n")).otherwise(F.lit(0))).cast("bigint")


def relationship_audit(spark: SparkSession, tables) -> DataFrame:
    """Stored requests whose agency, category or location reference finds no parent row."""
    t = as_tables(spark, tables)
    names = {"agency_code": "MissingAgency", "category_id": "MissingCategory", "location_id": "MissingLocation"}
    parts = []
    for column, _, ref_table, ref_column in FOREIGN_KEYS:
        counts = _reference_counts(t, column, ref_table, ref_column)
        # A NULL agency or category counts as missing; a NULL location is allowed.
        parts.append(counts.agg(_orphan_sum(counts, column, column != "location_id").alias(names[column])))
    return parts[0].crossJoin(parts[1]).crossJoin(parts[2])


def foreign_key_audit(spark: SparkSession, tables) -> DataFrame:
    """The three declared foreign keys with the stored rows that break each."""
    t = as_tables(spark, tables)
    out = None
    for column, constraint, ref_table, ref_column in FOREIGN_KEYS:
        counts = _reference_counts(t, column, ref_table, ref_column)
        row = counts.agg(F.coalesce(_orphan_sum(counts, column, False), F.lit(0)).cast("bigint").alias("OrphanRows"))
        row = row.select(
            F.lit("servicerequest").alias("TABLE_NAME"),
            F.lit(column).alias("COLUMN_NAME"),
            F.lit(constraint).alias("CONSTRAINT_NAME"),
            F.lit(ref_table).alias("REFERENCED_TABLE_NAME"),
            F.lit(ref_column).alias("REFERENCED_COLUMN_NAME"),
            "OrphanRows",
        )
        out = row if out is None else out.unionByName(row)
    return out


def primary_key_audit(spark: SparkSession, tables) -> DataFrame:
    """The four declared primary keys, tested for NULL and repeated values."""
    t = as_tables(spark, tables)
    out = None
    for table, column in PRIMARY_KEYS:
        per_value = t.get(table).groupBy(_key(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        row = per_value.agg(
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("NullKeys"),
            F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("DuplicateKeys"),
        ).select(
            F.lit(table).alias("TABLE_NAME"),
            F.lit(column).alias("COLUMN_NAME"),
            F.lit("PRIMARY").alias("CONSTRAINT_NAME"),
            "NullKeys",
            "DuplicateKeys",
        )
        out = row if out is None else out.unionByName(row)
    return out


def _natural_key_groups(df: DataFrame, keys: tuple[str, ...], text: tuple[str, ...]) -> DataFrame:
    """Groups of equal natural keys (text folded, NULL equal to NULL) with their smallest spelling."""
    group = [folded(k).alias(f"__f_{k}") if k in text else F.col(k).alias(f"__f_{k}") for k in keys]
    out = df.groupBy(*group).agg(
        F.min(F.struct(*[F.col(k) for k in keys])).alias("__shown"), F.count(F.lit(1)).alias("DuplicateCount")
    )
    return out.select(*[F.col(f"__shown.{k}").alias(k) for k in keys], "DuplicateCount")


def _category_groups(t: Tables) -> DataFrame:
    return _natural_key_groups(t.problemcategory, ("problem", "problem_detail"), ("problem", "problem_detail"))


def _location_groups(t: Tables) -> DataFrame:
    return _natural_key_groups(t.incident_location, LOCATION_NATURAL_KEY, LOCATION_TEXT)


def duplicate_categories(spark: SparkSession, tables, limit: int = 10) -> DataFrame:
    """Category natural keys stored more than once, most repeated first."""
    groups = _category_groups(as_tables(spark, tables)).where(F.col("DuplicateCount") > 1)
    return (
        groups.select(
            F.col("problem").alias("Problem"), F.col("problem_detail").alias("ProblemDetail"), "DuplicateCount"
        )
        .orderBy(F.desc("DuplicateCount"), F.asc_nulls_first("Problem"), F.asc_nulls_first("ProblemDetail"))
        .limit(limit)
    )


_LOCATION_OUT = {
    "incident_address": "IncidentAddress",
    "city": "City",
    "borough": "Borough",
    "incident_zip": "IncidentZip",
    "latitude": "Latitude",
    "longitude": "Longitude",
}


def duplicate_locations(spark: SparkSession, tables, limit: int = 10) -> DataFrame:
    """Six-column location natural keys stored more than once, most repeated first."""
    groups = _location_groups(as_tables(spark, tables)).where(F.col("DuplicateCount") > 1)
    out = groups.select(*[F.col(k).alias(v) for k, v in _LOCATION_OUT.items()], "DuplicateCount")
    return out.orderBy(F.desc("DuplicateCount"), *[F.asc_nulls_first(v) for v in _LOCATION_OUT.values()]).limit(limit)


def model_integrity_report(spark: SparkSession, tables) -> DataFrame:
    """Orphans, declared keys and repeated natural keys of the stored model as (CheckName, Value)."""
    t = as_tables(spark, tables)
    rel = relationship_audit(spark, t)
    rows = [
        rel.select(F.lit(c).alias("CheckName"), F.col(c).cast("bigint").alias("Value"))
        for c in ("MissingAgency", "MissingCategory", "MissingLocation")
    ]
    pk = primary_key_audit(spark, t)
    for measure in ("NullKeys", "DuplicateKeys"):
        rows.append(
            pk.select(
                F.concat_ws(" ", F.concat_ws(".", "TABLE_NAME", "COLUMN_NAME"), F.lit(measure)).alias("CheckName"),
                F.col(measure).alias("Value"),
            )
        )
    fk = foreign_key_audit(spark, t)
    rows.append(
        fk.select(
            F.concat_ws(" ", F.concat_ws(".", "TABLE_NAME", "COLUMN_NAME"), F.lit("OrphanRows")).alias("CheckName"),
            F.col("OrphanRows").alias("Value"),
        )
    )
    for name, groups in (("DuplicateCategoryKeys", _category_groups(t)), ("DuplicateLocationKeys", _location_groups(t))):
        rows.append(
            groups.agg(F.count(F.when(F.col("DuplicateCount") > 1, F.lit(1))).alias("Value")).select(
                F.lit(name).alias("CheckName"), "Value"
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# --------------------------------------------------------------------------- reference SQL


def _f(x: str) -> str:
    return f"strip_accents(lower(rtrim({x}, ' ')))"


RELATIONSHIP_AUDIT_SQL = f"""
SELECT SUM(CASE WHEN NOT EXISTS (SELECT 1 FROM agency a WHERE {_f('a.agency_code')} = {_f('s.agency_code')}) THEN 1 ELSE 0 END)::BIGINT AS MissingAgency,
       SUM(CASE WHEN NOT EXISTS (SELECT 1 FROM problemcategory c WHERE c.category_id = s.category_id) THEN 1 ELSE 0 END)::BIGINT AS MissingCategory,
       SUM(CASE WHEN s.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM incident_location l WHERE l.location_id = s.location_id)
                THEN 1 ELSE 0 END)::BIGINT AS MissingLocation
FROM servicerequest s
"""

FOREIGN_KEY_AUDIT_SQL = f"""
SELECT 'servicerequest' AS TABLE_NAME, 'agency_code' AS COLUMN_NAME, 'servicerequest_ibfk_1' AS CONSTRAINT_NAME,
       'agency' AS REFERENCED_TABLE_NAME, 'agency_code' AS REFERENCED_COLUMN_NAME,
       COUNT(CASE WHEN s.agency_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agency a WHERE {_f('a.agency_code')} = {_f('s.agency_code')}) THEN 1 END)::BIGINT AS OrphanRows
FROM servicerequest s
UNION ALL
SELECT 'servicerequest', 'category_id', 'servicerequest_ibfk_2', 'problemcategory', 'category_id',
       COUNT(CASE WHEN s.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM problemcategory c WHERE c.category_id = s.category_id) THEN 1 END)::BIGINT
FROM servicerequest s
UNION ALL
SELECT 'servicerequest', 'location_id', 'servicerequest_ibfk_3', 'incident_location', 'location_id',
       COUNT(CASE WHEN s.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM incident_location l WHERE l.location_id = s.location_id) THEN 1 END)::BIGINT
FROM servicerequest s
"""


def _pk_sql(table: str, column: str) -> str:
    k = _f(column) if column == "agency_code" else column
    return f"""SELECT '{table}' AS TABLE_NAME, '{column}' AS COLUMN_NAME, 'PRIMARY' AS CONSTRAINT_NAME,
       COALESCE(SUM(CASE WHEN k IS NULL THEN n END), 0)::BIGINT AS NullKeys,
       COALESCE(SUM(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0)::BIGINT AS DuplicateKeys
FROM (SELECT {k} AS k, COUNT(*) AS n FROM {table} GROUP BY 1)"""


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_pk_sql(t, c) for t, c in PRIMARY_KEYS)

DUPLICATE_CATEGORIES_SQL = f"""
SELECT s.p AS Problem, s.d AS ProblemDetail, n::BIGINT AS DuplicateCount FROM
 (SELECT min(struct_pack(p := problem, d := problem_detail)) AS s, COUNT(*) AS n FROM problemcategory
  GROUP BY {_f('problem')}, {_f('problem_detail')} HAVING COUNT(*) > 1)
ORDER BY DuplicateCount DESC, Problem NULLS FIRST, ProblemDetail NULLS FIRST LIMIT 10
"""

DUPLICATE_LOCATIONS_SQL = f"""
SELECT s.a AS IncidentAddress, s.c AS City, s.b AS Borough, s.z AS IncidentZip, s.la AS Latitude, s.lo AS Longitude,
       n::BIGINT AS DuplicateCount FROM
 (SELECT min(struct_pack(a := incident_address, c := city, b := borough, z := incident_zip, la := latitude, lo := longitude)) AS s,
         COUNT(*) AS n FROM incident_location
  GROUP BY {_f('incident_address')}, {_f('city')}, {_f('borough')}, {_f('incident_zip')}, latitude, longitude HAVING COUNT(*) > 1)
ORDER BY DuplicateCount DESC, IncidentAddress NULLS FIRST, City NULLS FIRST, Borough NULLS FIRST, IncidentZip NULLS FIRST,
         Latitude NULLS FIRST, Longitude NULLS FIRST LIMIT 10
"""

MODEL_INTEGRITY_REPORT_SQL = f"""
WITH rel AS ({RELATIONSHIP_AUDIT_SQL}), pk AS ({PRIMARY_KEY_AUDIT_SQL}), fk AS ({FOREIGN_KEY_AUDIT_SQL})
SELECT 'MissingAgency' AS CheckName, MissingAgency AS Value FROM rel
UNION ALL SELECT 'MissingCategory', MissingCategory FROM rel
UNION ALL SELECT 'MissingLocation', MissingLocation FROM rel
UNION ALL SELECT TABLE_NAME || '.' || COLUMN_NAME || ' NullKeys', NullKeys FROM pk
UNION ALL SELECT TABLE_NAME || '.' || COLUMN_NAME || ' DuplicateKeys', DuplicateKeys FROM pk
UNION ALL SELECT TABLE_NAME || '.' || COLUMN_NAME || ' OrphanRows', OrphanRows FROM fk
UNION ALL SELECT 'DuplicateCategoryKeys', COUNT(*)::BIGINT FROM
  (SELECT 1 FROM problemcategory GROUP BY {_f('problem')}, {_f('problem_detail')} HAVING COUNT(*) > 1)
UNION ALL SELECT 'DuplicateLocationKeys', COUNT(*)::BIGINT FROM
  (SELECT 1 FROM incident_location GROUP BY {_f('incident_address')}, {_f('city')}, {_f('borough')}, {_f('incident_zip')},
   latitude, longitude HAVING COUNT(*) > 1)
"""
