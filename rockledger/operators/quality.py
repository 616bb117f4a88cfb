"""Data-quality scores of a cleaned table and the rated score history.

One scan computes everything: the key's occurrence counts are a hash
aggregation with map-side partial counts (a hot key is one small counter per
task), followed by a single global aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rockledger.context import RunContext
from rockledger.operators.ranking import running_totals

WELL_COMPLETENESS = ["licence_id", "uwi", "licensee", "well_class", "formation"]
SPILL_COMPLETENESS = ["spill_no", "company", "spill_date", "source", "cause"]


def dq_score(df: DataFrame, completeness_cols: list[str], key: str, source_table: str) -> DataFrame:
    """Completeness, uniqueness, validity and weighted overall score (0-100).

    completeness is the mean non-NULL share of the columns; uniqueness the
    share of rows whose key occurs exactly once; validity the share of rows
    that passed validation. overall = 0.4 c + 0.3 u + 0.3 v from unrounded
    parts; each output is rounded half up to 2 places. No rows gives NULL for
    these; timeliness is 100 in any case.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("validation_passed")).alias("valid"),
        *[F.count(F.col(c)).alias(f"nn_{c}") for c in completeness_cols if c != key],
        F.count(F.col(key)).alias(f"nn_{key}") if key in completeness_cols else F.lit(0).alias("_unused"),
    )
    totals = per_key.agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).alias("unique_rows"),
        F.sum("valid").alias("valid"),
        *[F.sum(f"nn_{c}").alias(f"nn_{c}") for c in completeness_cols],
    )
    completeness, uniqueness, validity, overall = _scores(completeness_cols)
    timeliness = F.lit(100).cast("decimal(5,2)").alias("timeliness_pct")
    return totals.select(F.lit(source_table).alias("source_table"), completeness, uniqueness, validity, timeliness, overall)


def _scores(completeness_cols: list[str]) -> list[Column]:
    """The scores of a row that holds the counts n, unique_rows, valid and nn_<column>; NULL if n is 0 or NULL."""
    n = F.col("n").cast("decimal(20,0)")

    def pct(c: str) -> Column:
        return F.try_divide(F.col(c).cast("decimal(20,0)") * 100, n)

    def weighted(c: Column, weight: float) -> Column:
        return c * F.lit(weight).cast("decimal(2,1)")

    completeness = reduce(lambda a, b: a + b, [pct(f"nn_{c}") for c in completeness_cols]) / len(completeness_cols)
    uniqueness, validity = pct("unique_rows"), pct("valid")
    named = {
        "completeness_pct": completeness,
        "uniqueness_pct": uniqueness,
        "validity_pct": validity,
        "overall_score": weighted(completeness, 0.4) + weighted(uniqueness, 0.3) + weighted(validity, 0.3),
    }
    return [F.when(n > 0, F.round(score, 2)).cast("decimal(5,2)").alias(name) for name, score in named.items()]


def scores_by_load(loads: DataFrame, rows: DataFrame, completeness_cols: list[str], key: str, load: str) -> DataFrame:
    """The scores that a table had after each of its loads, in the order of their names.

    `loads` lists all loads in its column `load`; the same column of `rows` names the
    load that brought a row in. Each load is reduced to what it adds to the counts
    behind the scores, and their running totals give the scores, so no row is read
    once per later load. A key is unique from its first row until its second: the
    first adds one unique row and the second takes it away, whatever comes later.
    Spark drops all but the first two rows of a key before the shuffle, so a key that
    many rows share costs no more than others.

    Returns the load, records and the four scores (NULL while there are no records).
    """
    added = rows.groupBy(load).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("validation_passed").alias("valid"),
        *[F.count(c).alias(f"nn_{c}") for c in completeness_cols],
    )
    nth = F.row_number().over(Window.partitionBy(key).orderBy(load))
    first_two = rows.select(key, load).withColumn("nth", nth).filter("nth <= 2")
    unique = first_two.groupBy(load).agg(F.sum(F.when(F.col("nth") == 1, 1).otherwise(-1)).alias("unique_rows"))
    counts = ["n", "unique_rows", "valid", *(f"nn_{c}" for c in completeness_cols)]
    parts = loads.select(load).distinct().join(added, load, "left").join(unique, load, "left").fillna(0, counts)
    totals = running_totals(parts, [F.col(load)], counts)
    return totals.select(load, F.col("n").alias("records"), *_scores(completeness_cols))


def dq_scores_spills(silver_spills: DataFrame) -> DataFrame:
    return dq_score(silver_spills, SPILL_COMPLETENESS, "spill_no", "spills_cleaned")


def dq_scores_wells(silver_wells: DataFrame) -> DataFrame:
    return dq_score(silver_wells, WELL_COMPLETENESS, "uwi", "wells_cleaned")


def spill_scores_by_file(files: DataFrame, silver_spills: DataFrame) -> DataFrame:
    """scores_by_load() of cleaned spills with the source_file that first held them."""
    rows = silver_spills.withColumnRenamed("source_file", "file_name")
    return scores_by_load(files, rows, SPILL_COMPLETENESS, "spill_no", "file_name")


def stamp_scores(scores: DataFrame, ctx: RunContext) -> DataFrame:
    """A score row as stored in the metrics history (batch id and time)."""
    return scores.select(
        F.lit(ctx.batch_id).alias("batch_id"), "*",
        F.lit(ctx.run_ts_naive_utc).cast("timestamp").alias("calculated_at"),
    )


def dq_summary(history: DataFrame) -> DataFrame:
    """Score history, newest first, with a rating band."""
    s = F.col("overall_score")
    rating = (
        F.when(s >= 95, "EXCELLENT").when(s >= 85, "GOOD").when(s >= 70, "FAIR").otherwise("POOR")
    )
    return history.select("source_table", "overall_score", rating.alias("quality_rating"), "calculated_at").orderBy(
        F.col("calculated_at").desc(), F.col("source_table")
    )
