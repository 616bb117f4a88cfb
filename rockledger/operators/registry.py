"""Well-registry analyses: status history, late filings, duplicates, conflicts.

Status histories are split over range partitions, so no single well is gathered
into one task; late filings are found in windows over a well's rows, which Spark
keeps on disk if they are many. Company-level counts use partial (map-side)
aggregation or mergeable sketches so a dominant company stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rockledger.functions.text import collapse_ws, sql_strip, strip_ws
from rockledger.session import checkpoint_root
from rockledger.sources.ingest import REGISTRY_RECORD_COLUMNS, REGISTRY_RECORDS_SQL, deal_by_well, registry_records


def well_key(c: Column) -> Column:
    """UWI with surrounding white space removed, upper-cased."""
    return F.upper(strip_ws(c))


def company_norm(c: Column) -> Column:
    """Company with outer white space removed, inner runs as one space, upper-cased."""
    return F.upper(collapse_ws(c))


def status_history(silver_registry_df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per well, the status changes in date order with the previous status and gap.

    A row is a change when its status differs (NULL-safe) from the previous
    row of its well, or it has none. Rows are range-partitioned on (well,
    date, row_id), so one well's filings may span several partitions and no
    well, however many filings it has, lands in a single task. Windows run
    per (partition, well); what a partition needs from the ones before it
    (the previous row, the latest earlier change of its first well) comes
    from boundary tables with one row per partition, which are broadcast.
    A given number of `partitions` also holds for the windows.
    """
    n = partitions or int(silver_registry_df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = ["well_key", "status_date", "row_id"]
    dated = silver_registry_df.filter(F.col("status_date").isNotNull()).select(
        well_key(F.col("uwi")).alias("well_key"), "row_id", "status_date",
        F.upper(strip_ws(F.col("status"))).alias("status"),
    )
    # Spark samples new boundaries each time it range-partitions, so the rows are
    # stored once with their partition and everything below reads that copy.
    checkpoint_root(dated.sparkSession)
    ranged = dated.repartitionByRange(n, *order).select("*", F.spark_partition_id().alias("_part")).checkpoint()
    dealt = ranged.repartition(partitions, "_part", "well_key") if partitions else ranged

    # One row per non-empty partition: its first well and its last row, and
    # the last row of the partition before it.
    bounds = ranged.groupBy("_part").agg(
        F.min(F.struct(*order)).getField("well_key").alias("_first_well"),
        F.max(F.struct(*order, "status")).alias("_last"),
    )
    bounds = bounds.withColumn("_prev_last", F.lag("_last").over(Window.orderBy("_part")))

    w = Window.partitionBy("_part", "well_key").orderBy("status_date", "row_id")
    local = dealt.select(
        "*", F.lag("status").over(w).alias("_lag"), (F.row_number().over(w) == 1).alias("_head")
    ).join(F.broadcast(bounds.select("_part", "_prev_last")), "_part")
    continued = F.coalesce(F.col("_prev_last.well_key") == F.col("well_key"), F.lit(False))
    has_prev = ~F.col("_head") | continued
    prev_status = F.when(F.col("_head"), F.when(continued, F.col("_prev_last.status"))).otherwise(F.col("_lag"))
    changes = local.select("_part", *order, "status", prev_status.alias("prev_status"), has_prev.alias("_has_prev")).filter(
        ~F.col("_has_prev") | ~F.col("status").eqNullSafe(F.col("prev_status"))
    )

    # Latest change date of each partition's last well inside the partition,
    # carried forward over the partitions that well spans.
    last_well = bounds.select("_part", F.col("_last.well_key").alias("_lw"))
    last_change = (
        changes.join(F.broadcast(last_well), "_part")
        .filter(F.col("well_key").eqNullSafe(F.col("_lw")))
        .groupBy("_part")
        .agg(F.max("status_date").alias("_lc"))
    )
    carried = bounds.join(last_change, "_part", "left").withColumn(
        "_running",
        F.last("_lc", ignorenulls=True).over(
            Window.partitionBy("_last.well_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    before = Window.orderBy("_part")
    carry = carried.select(
        "_part", "_first_well",
        F.when(F.lag("_last").over(before).getField("well_key") == F.col("_first_well"),
               F.lag("_running").over(before)).alias("_carry"),
    )

    w2 = Window.partitionBy("_part", "well_key").orderBy("status_date", "row_id")
    prev_change = F.coalesce(
        F.lag("status_date").over(w2), F.when(F.col("well_key") == F.col("_first_well"), F.col("_carry"))
    )
    return changes.join(F.broadcast(carry), "_part").select(
        "well_key", "row_id", "status", "status_date",
        F.when(F.col("_has_prev"), F.col("prev_status")).alias("prev_status"),
        F.datediff("status_date", prev_change).cast("int").alias("days_since_prev"),
    )


def late_rows(silver_registry_df: DataFrame) -> DataFrame:
    """Rows filed in a later file than a row of the same well with a newer date.

    A running max over the strictly earlier files of the well gives the newest
    date filed before; a row is late when that is newer than its own date, and it
    is the date that supersedes it. Files are numbered in each well, so that both
    windows work on the same rows and these move between tasks once.
    """
    rows = silver_registry_df.select(
        "row_id", well_key(F.col("uwi")).alias("well_key"), "source_file", "status_date"
    ).filter("status_date IS NOT NULL AND well_key IS NOT NULL")
    well = Window.partitionBy("well_key")
    numbered = rows.withColumn("file_no", F.dense_rank().over(well.orderBy("source_file")))
    before = well.orderBy("file_no").rangeBetween(Window.unboundedPreceding, -1)
    return numbered.withColumn("superseded_by_date", F.max("status_date").over(before)).filter(
        "superseded_by_date > status_date"
    ).select("row_id", "well_key", "source_file", "status_date", "superseded_by_date")


def duplicate_filings(registry_rows: DataFrame) -> DataFrame:
    """Registry contents filed two or more times, with copy counts.

    Grouping is on the record columns themselves; the content hash is only
    computed for the (few) repeated contents. Rows are dealt by well first, since
    grouping before the shuffle would sort them all and merge few.
    """
    cols = REGISTRY_RECORD_COLUMNS
    g = deal_by_well(registry_rows).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("row_id").alias("first_row_id"),
        F.size(F.collect_set("source_file")).cast("long").alias("files"),
    ).filter(F.col("copies") >= 2)
    return registry_records(g).select("record_hash", "copies", "first_row_id", "files")


def licence_company_conflicts(registry_rows: DataFrame) -> DataFrame:
    """Licences that the registry shows under two or more companies."""
    c = F.upper(strip_ws(F.col("company")))
    rows = registry_rows.select("licence", c.alias("company"), well_key(F.col("uwi")).alias("well")).filter(
        F.col("company").isNotNull() & (F.col("company") != "")
    )
    g = rows.groupBy("licence").agg(
        F.array_sort(F.collect_set("company")).alias("companies"),
        F.countDistinct("well").alias("wells"),
    )
    return g.filter(F.size("companies") >= 2)


def company_name_variants(registry_rows: DataFrame) -> DataFrame:
    """Raw company spellings grouped under their normalized name (2+ spellings)."""
    rows = registry_rows.select("company", company_norm(F.col("company")).alias("company_norm")).filter(
        F.col("company_norm").isNotNull() & (F.col("company_norm") != "")
    )
    g = rows.groupBy("company_norm").agg(
        F.array_sort(F.collect_set("company")).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.filter(F.size("variants") >= 2)


def approx_wells_by_company(registry_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct wells per normalized company (HyperLogLog++ sketch)."""
    rows = registry_rows.select(
        company_norm(F.col("company")).alias("company_norm"), well_key(F.col("uwi")).alias("well")
    ).filter(F.col("company_norm").isNotNull() & (F.col("company_norm") != ""))
    return rows.groupBy("company_norm").agg(F.approx_count_distinct("well", rsd).alias("approx_wells"))


def approvals_without_registry(raw_wells: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Approved UWIs (from raw well records) that never appear in the registry."""
    approved = raw_wells.select(well_key(F.col("uwi")).alias("uwi")).filter(F.col("uwi").isNotNull()).distinct()
    known = registry_rows.select(well_key(F.col("uwi")).alias("uwi")).distinct()
    return approved.join(known, "uwi", "left_anti")


def reissued_files(licence_files: DataFrame, spill_files: DataFrame) -> DataFrame:
    """Groups of JSON files with byte-identical bodies, per source."""
    files = licence_files.select(F.lit("wells").alias("source"), "file_name", "body").unionByName(
        spill_files.select(F.lit("spills").alias("source"), "file_name", "body")
    )
    hashed = files.select("source", "file_name", F.sha2(F.col("body"), 256).alias("body_hash"))
    g = hashed.groupBy("source", "body_hash").agg(F.array_sort(F.collect_list("file_name")).alias("files"))
    return g.withColumn("copies", F.size("files").cast("bigint")).filter(F.col("copies") >= 2)


# Reference SQL (DuckDB dialect, raw tables as views) used by the tests.
# Python-style white space is approximated by [ \t\n\r\f\v].

LICENCE_COMPANY_CONFLICTS_SQL = r"""
WITH r AS (
  SELECT licence,
         upper(regexp_replace(company, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS company,
         upper(regexp_replace(uwi, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS well
  FROM registry_rows
)
SELECT licence, list_sort(list(DISTINCT company)) AS companies, count(DISTINCT well) AS wells
FROM r WHERE company IS NOT NULL AND company <> ''
GROUP BY licence HAVING count(DISTINCT company) >= 2
"""

COMPANY_NAME_VARIANTS_SQL = r"""
WITH r AS (
  SELECT company,
         upper(regexp_replace(regexp_replace(company, '[ \t\n\r\f\v]+', ' ', 'g'), '^ | $', '', 'g')) AS company_norm
  FROM registry_rows
)
SELECT company_norm, list_sort(list(DISTINCT company)) AS variants, count(*) AS rows
FROM r WHERE company_norm IS NOT NULL AND company_norm <> ''
GROUP BY company_norm HAVING count(DISTINCT company) >= 2
"""

REISSUED_REPORT_FILES_SQL = r"""
WITH f AS (
  SELECT 'wells' AS source, file_name, sha256(body) AS body_hash FROM licence_files
  UNION ALL
  SELECT 'spills', file_name, sha256(body) FROM spill_files
)
SELECT source, body_hash, list_sort(list(file_name)) AS files, count(*) AS copies
FROM f GROUP BY source, body_hash HAVING count(*) >= 2
"""

# Registry records deduplicated by content (first filing wins), as the
# cleaned registry holds them, with ISO status dates.
_REGISTRY_KEPT_SQL = r"""
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY licence, location, well_name, uwi, company, field, pool, unit, multi,
                   status, status_date, uwi_status, uwi_date
      ORDER BY source_file, row_id) AS rn
    FROM registry_rows) WHERE rn = 1
),
dated AS (
  SELECT row_id, source_file,
         upper(regexp_replace(uwi, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS well_key,
         upper(regexp_replace(status, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS status,
         CASE WHEN regexp_full_match(trim(status_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(trim(status_date) AS DATE) END AS status_date
  FROM kept
)
"""

LATE_REGISTRY_ROWS_SQL = "WITH " + _REGISTRY_KEPT_SQL + r"""
SELECT a.row_id, a.well_key, a.source_file, a.status_date, max(b.status_date) AS superseded_by_date
FROM dated a JOIN dated b
  ON a.well_key = b.well_key AND b.status_date > a.status_date AND b.source_file < a.source_file
WHERE a.status_date IS NOT NULL
GROUP BY a.row_id, a.well_key, a.source_file, a.status_date
"""

REGISTRY_STATUS_HISTORY_SQL = "WITH " + _REGISTRY_KEPT_SQL + r""",
ordered AS (
  SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS n
  FROM dated WHERE status_date IS NOT NULL
  WINDOW w AS (PARTITION BY well_key ORDER BY status_date, row_id)
),
changes AS (SELECT * FROM ordered WHERE n = 1 OR status IS DISTINCT FROM prev)
SELECT well_key, row_id, status, status_date,
       lag(status) OVER w AS prev_status,
       CAST(status_date - lag(status_date) OVER w AS INTEGER) AS days_since_prev
FROM changes
WINDOW w AS (PARTITION BY well_key ORDER BY status_date, row_id)
"""

# Reference SQL (DuckDB dialect) of duplicate_filings.
REGISTRY_DUPLICATE_FILINGS_SQL = "WITH " + REGISTRY_RECORDS_SQL + r"""
SELECT record_hash, count(*) AS copies, min(row_id) AS first_row_id, count(DISTINCT source_file) AS files
FROM records GROUP BY record_hash HAVING count(*) >= 2
"""

# Reference SQL (DuckDB dialect) of approvals_without_registry: UWIs of the
# records in well-formed approval files, against every registry UWI.
APPROVALS_WITHOUT_REGISTRY_SQL = f"""
WITH f AS (SELECT body FROM licence_files WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
recs AS (
  SELECT unnest(CAST(json_extract(body, '$.well_licences') AS JSON[])) AS rec
  FROM f WHERE json_type(body, '$.well_licences') = 'ARRAY'
),
approved AS (
  SELECT DISTINCT upper({sql_strip("rec->>'uwi'")}) AS uwi FROM recs WHERE rec->>'uwi' IS NOT NULL
),
known AS (SELECT DISTINCT upper({sql_strip("uwi")}) AS uwi FROM registry_rows WHERE uwi IS NOT NULL)
SELECT uwi FROM approved WHERE uwi NOT IN (SELECT uwi FROM known)
"""
