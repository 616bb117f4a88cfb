"""Spills set against the wells of the day: who produced how much, and which wells stood at the place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rockledger.functions.text import WS_RUN, strip_ws
from rockledger.operators.registry import company_norm, well_key
from rockledger.operators.well_timeline import PRODUCING

STATE_COLUMNS = ["status", "company", "location"]


def well_states(silver_registry: DataFrame) -> DataFrame:
    """Each well's state over time: (well_key, since, until, status, company, location), values as filed.

    A state holds from the date of its row up to the day before the well's next dated row; `until` is NULL
    for the last one. Of rows with one date the largest row_id counts, so a well's window
    holds at most one row for each day.
    """
    days = (
        silver_registry.filter(F.col("status_date").isNotNull())
        .groupBy(well_key(F.col("uwi")).alias("well_key"), F.col("status_date").alias("since"))
        .agg(F.max(F.struct("row_id", *STATE_COLUMNS)).alias("state"))
    )
    following = F.lead("since").over(Window.partitionBy("well_key").orderBy("since"))
    return days.select("well_key", "since", F.date_sub(following, 1).alias("until"), *[f"state.{c}" for c in STATE_COLUMNS])


def _producing_days(states: DataFrame, last_day: DataFrame) -> DataFrame:
    """(company, year, producing_days): a state is cut into calendar years, never into days."""
    spans = (
        states.filter(F.upper(strip_ws("status")).isin(PRODUCING))
        .crossJoin(F.broadcast(last_day))  # one row
        .select(company_norm(F.col("company")).alias("company"), "since", F.coalesce("until", "last_day").alias("until"))
        .filter("company <> ''")
    )
    years = spans.select("*", F.explode(F.sequence(F.year("since"), F.year("until"))).alias("year"))
    first = F.greatest("since", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least("until", F.make_date("year", F.lit(12), F.lit(31)))
    return years.groupBy("company", "year").agg(F.sum(F.datediff(last, first) + 1).cast("long").alias("producing_days"))


def spills_per_producing_well(silver_registry: DataFrame, silver_spills: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each company's spills of a year in relation to the wells it had in production.

    Both sides are reduced to one row per company and year before they are joined. Companies are compared by
    their normalized names, those of spills after the alias list has given the legal name. Spills
    after the registry's last status date are left out, as nothing is known of the wells then.

    Returns company, year, producing_days (pairs of well and day), spills (distinct numbers) and spills_per_well
    (spills per well-year; NULL without producing days).
    """
    last_day = silver_registry.agg(F.max("status_date").alias("last_day"))
    legal = aliases.select(F.col("alias").alias("company"), "legal_name")
    spills = (
        silver_spills.select("company", "spill_date", "spill_no")
        .crossJoin(F.broadcast(last_day))
        .filter("spill_date <= last_day")
        .join(legal, "company", "left")
        .groupBy(company_norm(F.coalesce("legal_name", "company")).alias("company"), F.year("spill_date").alias("year"))
        .agg(F.countDistinct("spill_no").alias("spills"))
        .filter("company <> '' AND spills > 0")
    )
    both = _producing_days(well_states(silver_registry), last_day).join(spills, ["company", "year"], "full")
    days_of_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date("year", F.lit(1), F.lit(1)))
    return both.fillna(0, ["producing_days", "spills"]).select(
        "company", "year", "producing_days", "spills",
        F.try_divide("spills", F.col("producing_days") / days_of_year).alias("spills_per_well"),
    )


def site_key(location: Column) -> Column:
    """A legal subdivision as it is compared: no white space, upper case, no quarter letter; NULL for no location."""
    plain = F.regexp_replace(F.upper(F.regexp_replace(location, WS_RUN, "")), "^([0-9]{2})[A-D]", "$1")
    return F.when(~plain.isin("", "N/A"), plain)


def trace_spills(silver_spills: DataFrame, silver_registry: DataFrame) -> DataFrame:
    """The wells that stood where a spill happened, on its day: one row per spill record and well.

    Spills and well states meet by location, so a state is compared only with the spills at its own place. Successive
    filings that change nothing here are first joined to one state. A spill without such a well, date or
    location has one row with NULL well_key, operator and status.
    """
    state = F.struct(*STATE_COLUMNS)
    well = Window.partitionBy("well_key").orderBy("since")
    changes = (
        well_states(silver_registry)
        .withColumn("same", state.eqNullSafe(F.lag(state).over(well)))
        .filter("NOT same")
        .withColumn("until", F.date_sub(F.lead("since").over(well), 1))
        .select("well_key", "since", "until", F.col("company").alias("operator"), "status", site_key(F.col("location")).alias("site"))
        .filter("site IS NOT NULL")
    )
    spills = silver_spills.select("record_hash", "spill_no", "spill_date", "company", site_key(F.col("location_lsd")).alias("spill_site"))
    stood = (F.col("site") == F.col("spill_site")) & (F.col("since") <= F.col("spill_date"))
    stood = stood & (F.col("until").isNull() | (F.col("spill_date") <= F.col("until")))
    return spills.join(changes, stood, "left").select(
        "record_hash", "well_key", "spill_no", "spill_date", "company", "operator", "status"
    )
