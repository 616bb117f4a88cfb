"""Star schema: dimensions, facts and stable surrogate keys.

Ids are 64-bit hashes of (entity, natural key), so they are equal in every
run and need no sequence or driver-side numbering; surrogate_keys stops in the
(astronomically rare) case of two keys sharing an id.

Join strategy: the calendar (11,323 days) and the status lookup (14 codes)
have fixed sizes and are broadcast explicitly. The alias list and the company
dimension have no fixed bound; their joins are left to Spark, which
broadcasts a side only when its estimated or (with adaptive execution)
measured size is below the broadcast threshold and keeps a sort-merge join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.functions.codes import CALENDAR_END, CALENDAR_START, WELL_STATUSES
from rockledger.functions.dates import date_key
from rockledger.functions.text import sql_trim_nonempty
from rockledger.sources.sinks import append_newer, latest_rows


def stable_id(entity: str, key: Column) -> Column:
    """64-bit id that depends only on the entity and its natural key."""
    return F.xxhash64(F.lit(entity), key)


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per calendar day with year, quarter, month and weekday attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d, start, end).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_well_status(spark: SparkSession) -> DataFrame:
    """The fourteen registry status codes with description and category."""
    return spark.createDataFrame(
        WELL_STATUSES, "well_status_type string, well_status_desc string, status_category string"
    )


def dim_company(
    silver_wells: DataFrame,
    silver_spills: DataFrame,
    aliases: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Company dimension from approval licensees, then spill companies.

    Names are compared exactly. A name seen in approvals takes its first
    approval date; otherwise its first spill date. Rows of an existing
    dimension keep their first-seen date, so a rerun only adds new names.
    display_name is the legal name of a matching alias, else the name itself.
    """
    sightings = company_sightings(silver_wells, silver_spills)
    if existing is not None:
        known = existing.select("company_name", F.lit(0).alias("seen_in"), "first_seen_date")
        sightings = known.unionByName(sightings)
    return named_companies(sightings, aliases)


def company_sightings(silver_wells: DataFrame, silver_spills: DataFrame) -> DataFrame:
    """First date of each company name in approvals (seen_in 1) and in spills (2).

    Sightings of several loads can be kept side by side; named_companies() takes the first.
    """
    approvals = (
        silver_wells.filter(sql_trim_nonempty("licensee"))
        .groupBy(F.col("licensee").alias("company_name"))
        .agg(F.min("licence_issued").alias("first_seen_date"))
        .withColumn("seen_in", F.lit(1))
    )
    spills = (
        silver_spills.filter(sql_trim_nonempty("company"))
        .groupBy(F.col("company").alias("company_name"))
        .agg(F.min("spill_date").alias("first_seen_date"))
        .withColumn("seen_in", F.lit(2))
    )
    return approvals.unionByName(spills).select("company_name", "seen_in", "first_seen_date")


def named_companies(sightings: DataFrame, aliases: DataFrame) -> DataFrame:
    """The company dimension from sightings, with the names that the alias list gives now."""
    best = sightings.groupBy("company_name").agg(F.min(F.struct("seen_in", "first_seen_date")).alias("b"))
    # The alias list is a curated lookup, but nothing bounds its size, so the
    # join strategy is left to Spark's size-checked broadcast threshold.
    named = best.join(aliases.select(F.col("alias").alias("company_name"), "legal_name"), "company_name", "left")
    return named.select(
        stable_id("company", F.col("company_name")).alias("company_id"),
        "company_name",
        F.coalesce("legal_name", "company_name").alias("display_name"),
        F.lit("OPERATOR").alias("company_type"),
        F.col("b.first_seen_date").alias("first_seen_date"),
        F.lit(None).cast("date").alias("last_seen_date"),
    )


def _company_key(df: DataFrame, name_col: str, dim: DataFrame) -> DataFrame:
    keys = dim.select(F.col("company_name").alias(name_col), "company_id")
    return df.join(keys, name_col, "left")


def fact_well_approvals(silver_wells: DataFrame, dim_company_df: DataFrame) -> DataFrame:
    """Approval fact: every cleaned licence-well row with company and date keys."""
    f = _company_key(silver_wells, "licensee", dim_company_df)
    return f.select(
        "record_hash", "licence_id", "uwi", "company_id",
        date_key(F.col("licence_issued"), CALENDAR_START, CALENDAR_END).alias("date_id"),
        "well_name", "well_class", "total_depth_m", "formation", "ground_elevation_m",
        "drilling_rig", "rig_no", "surface_location", "coordinates", "licence_issued",
        "validation_passed",
    )


FACT_WELL_COLUMNS = [
    "licence_id", "uwi", "company_id", "date_id", "well_name", "well_class", "total_depth_m",
    "formation", "ground_elevation_m", "drilling_rig", "rig_no", "surface_location",
    "coordinates", "licence_issued", "validation_passed",
]


def fact_spill_incidents(silver_spills: DataFrame, dim_company_df: DataFrame) -> DataFrame:
    """Spill fact: every cleaned spill, valid or not, with company and date keys."""
    f = _company_key(silver_spills, "company", dim_company_df)
    return f.select(
        "record_hash", "company_id",
        date_key(F.col("spill_date"), CALENDAR_START, CALENDAR_END).alias("date_id"),
        "spill_date", "spill_no", "source", "cause", "location_lsd",
        "oil_vol_bbl", "sw_vol_bbl", "other_vol_bbl", "recovered_vol_bbl",
        "total_area_m2", "off_lease_area_m2", "validation_passed",
    )


def alias_key_map(dim_company_df: DataFrame) -> DataFrame:
    """(company_id -> target_id) for names whose display name is another row's name."""
    a = dim_company_df.select(
        F.col("company_id").alias("src_id"), F.col("company_name").alias("src_name"), F.col("display_name").alias("target_name")
    ).filter(F.col("target_name") != F.col("src_name"))
    b = dim_company_df.select(F.col("company_name").alias("target_name"), F.col("company_id").alias("target_id"))
    return a.join(b, "target_name").filter(F.col("target_id") != F.col("src_id")).select("src_id", "target_id")


def remap_company_keys(fact: DataFrame, dim_company_df: DataFrame) -> DataFrame:
    """Move facts filed under an alias to the id of its legal name (one hop)."""
    m = alias_key_map(dim_company_df)
    out = fact.join(m, fact["company_id"] == m["src_id"], "left")
    cols = [F.coalesce(m["target_id"], fact["company_id"]).alias("company_id") if c == "company_id" else fact[c] for c in fact.columns]
    return out.select(*cols)


def dim_well(silver_registry_df: DataFrame) -> DataFrame:
    """Latest registry state per exact UWI text (NULL status dates rank last).

    A per-UWI max over (has date, date, row_id, …) is a hash aggregation with
    map-side partial results, so no window sort is needed and a well with
    many filings costs one buffer, not one group in memory.
    """
    cols = ["licence", "well_name", "company", "location", "field_code", "pool_code", "status", "status_date"]
    latest = silver_registry_df.groupBy("uwi").agg(
        F.max(
            F.struct(
                F.col("status_date").isNotNull().alias("_has"),
                F.col("status_date").alias("_d"),
                F.col("row_id").alias("_row"),
                *[F.col(c) for c in cols],
            )
        ).alias("w")
    )
    return latest.select(
        stable_id("well", F.col("uwi")).alias("well_id"),
        "uwi",
        *[F.col(f"w.{c}").alias(c) for c in cols],
        F.lit("UWI_KEY_LIST").alias("source"),
    )


DIM_WELL_COLUMNS = [
    "well_id", "uwi", "licence", "well_name", "company", "location", "field_code",
    "pool_code", "status", "status_date", "source",
]


def surrogate_keys(entity_keys: DataFrame) -> DataFrame:
    """(entity, natural_key, id); the id depends on nothing but the two keys.

    Two keys of an entity that share an id stop the job with an error that names
    both, so a collision is never merged unseen.
    """
    keys = entity_keys.select("entity", "natural_key", F.xxhash64("entity", "natural_key").alias("id"))
    return refuse_collisions(keys)


def refuse_collisions(keys: DataFrame) -> DataFrame:
    """Distinct (entity, natural_key, id) rows; fails if an id stands for two keys of an entity."""
    ids = keys.groupBy("entity", "id").agg(F.min("natural_key").alias("low"), F.max("natural_key").alias("high"))
    message = F.concat(F.lit("one id for two keys of "), F.col("entity"), F.lit(": "), F.col("low"), F.lit(" and "), F.col("high"))
    key = F.when(F.col("low") != F.col("high"), F.raise_error(message).cast("string")).otherwise(F.col("low"))
    return ids.select("entity", key.alias("natural_key"), "id")


def upsert_dim_well_table(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge a batch of cleaned registry rows into a stored well dimension.

    New UWIs are added; a stored UWI gets a new state only from a later status date
    (or any date where the stored one is NULL). Ids never change.
    """
    append_newer(spark, dim_well(batch).select(*DIM_WELL_COLUMNS), table_path, "uwi", ["status_date"])


def stored_dim_well(spark: SparkSession, table_path: str) -> DataFrame:
    """The current state of every well in a stored well dimension."""
    return latest_rows(spark.read.parquet(table_path), "uwi", ["status_date"])
