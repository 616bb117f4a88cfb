"""Apply a rule set to a table, split it, summarize it and quarantine failures.

validate() is one projection: every rule is evaluated on every row (no short
circuit) and the failed ones are collected into an array of violation
structs in rule order. A row passes when none of its violations is an ERROR,
so warnings alone never fail a record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.context import RunContext
from rockledger.functions.codes import REVIEW_STATES
from rockledger.operators.rules import RecordView, Rule, active
from rockledger.functions.text import strip_ws
from rockledger.sources.ingest import hash_payload

VIOLATION_TYPE = "array<struct<rule_id:string,severity:string,category:string,passed:boolean,message:string>>"


def violations(view: RecordView, rules: list[Rule], as_of: dt.date) -> Column:
    """Array of failed-rule structs in rule order (empty when all pass)."""
    items = []
    for rule in active(rules):
        ok, msg = rule.check(view, as_of)
        items.append(
            F.when(
                ~F.coalesce(ok, F.lit(False)),
                F.struct(
                    F.lit(rule.rule_id).alias("rule_id"),
                    F.lit(rule.severity).alias("severity"),
                    F.lit(rule.category).alias("category"),
                    F.lit(False).alias("passed"),
                    F.coalesce(msg, F.lit("")).alias("message"),
                ),
            )
        )
    if not items:
        return F.array().cast(VIOLATION_TYPE)
    return F.array_compact(F.array(*items))


def validate(df: DataFrame, view: RecordView, rules: list[Rule], as_of: dt.date) -> DataFrame:
    """Add violations, error_count, warn_count and validation_passed."""
    # Evaluated once inside a generator, so later filters on the verdict are
    # not pushed below it (which would evaluate every rule again).
    v = df.select("*", F.inline(F.array(F.struct(violations(view, rules, as_of).alias("violations")))))
    errors = F.size(F.filter("violations", lambda x: x["severity"] == "ERROR"))
    warns = F.size(F.filter("violations", lambda x: x["severity"] != "ERROR"))
    return v.withColumns(
        {
            "error_count": errors.cast("int"),
            "warn_count": warns.cast("int"),
            "validation_passed": errors == 0,
        }
    )


def split_by_validity(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, failed) rows; warning-only rows are passed."""
    return validated.filter("validation_passed"), validated.filter("NOT validation_passed")


def validation_summary(validated: DataFrame, source_table: str, ctx: RunContext, started_at: dt.datetime | None = None) -> DataFrame:
    """One validation log row: record, pass, fail, violation, error and warning counts."""
    agg = validated.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("validation_passed")).alias("passed_records"),
        F.count_if(~F.col("validation_passed")).alias("failed_records"),
        F.coalesce(F.sum(F.size("violations")), F.lit(0)).cast("bigint").alias("total_violations"),
        F.coalesce(F.sum("error_count"), F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce(F.sum("warn_count"), F.lit(0)).cast("bigint").alias("warnings"),
    )
    started = started_at or ctx.run_ts_naive_utc
    note = F.when(
        F.col("total_records") == 0, F.lit("No records")
    ).otherwise(
        F.format_string("%d violations (%d errors, %d warnings)", "total_violations", "errors", "warnings")
    )
    return agg.select(
        F.lit(ctx.batch_id).alias("batch_id"),
        F.lit(ctx.pipeline_version).alias("pipeline_version"),
        F.lit(source_table).alias("source_table"),
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(ctx.run_ts_naive_utc).cast("timestamp").alias("completed_at"),
        F.lit("SUCCESS").alias("status"),
        "total_records", "passed_records", "failed_records",
        "total_violations", "errors", "warnings",
        note.alias("notes"),
    )


def failed_validation_row(spark: SparkSession, source_table: str, ctx: RunContext, error: BaseException) -> DataFrame:
    """The validation log row of a run that stopped: zero counts and the error (500 characters)."""
    ts = ctx.run_ts_naive_utc
    counts = "total_records bigint, passed_records bigint, failed_records bigint, total_violations bigint, errors bigint, warnings bigint"
    return spark.createDataFrame(
        [(ctx.batch_id, ctx.pipeline_version, source_table, ts, ts, "FAILED", 0, 0, 0, 0, 0, 0, str(error)[:500])],
        "batch_id string, pipeline_version string, source_table string, started_at timestamp, completed_at timestamp, "
        f"status string, {counts}, notes string",
    )


def quarantine(validated: DataFrame, source_table: str, payload_col: str, ctx: RunContext) -> DataFrame:
    """Copy failed records (any ERROR) into quarantine rows with status OPEN.

    The payload is stored without bookkeeping keys (those starting with '_')
    and hashed again, so the quarantine row can be matched to its raw record.
    """
    failed = validated.filter(~F.col("validation_passed"))
    m = F.from_json(F.col(payload_col), "map<string,string>")
    clean = F.when(
        F.exists(F.map_keys(m), lambda k: k.startswith("_")),
        F.to_json(F.map_filter(F.from_json(F.col(payload_col), "map<string,variant>"), lambda k, v: ~k.startswith("_"))),
    ).otherwise(F.col(payload_col))
    return failed.select(
        F.lit(ctx.batch_id).alias("batch_id"),
        F.lit(source_table).alias("source_table"),
        hash_payload(clean).alias("record_hash"),
        clean.alias("raw_payload"),
        F.col("violations").alias("violation_summary"),
        "error_count",
        F.col("warn_count"),
        F.lit(ctx.run_ts_naive_utc).cast("timestamp").alias("quarantined_at"),
        F.lit("OPEN").alias("resolution_status"),
        F.lit(None).cast("string").alias("resolution_notes"),
    )


def resolve_reviews(decisions: DataFrame) -> DataFrame:
    """Current review status per (dataset, record_key) from the decision history.

    The current decision is the latest decided_at, ties to the larger
    decision_id. Statuses are trimmed and upper-cased; anything outside the
    four review states reads INVALID.
    """
    cur = decisions.groupBy("dataset", "record_key").agg(
        F.max(F.struct("decided_at", "decision_id", "status", "notes")).alias("c"),
        F.count(F.lit(1)).alias("decisions"),
    )
    status = F.upper(strip_ws(F.col("c.status")))
    return cur.select(
        "dataset",
        "record_key",
        F.when(status.isin(REVIEW_STATES), status).otherwise(F.lit("INVALID")).alias("status"),
        F.col("c.notes").alias("notes"),
        # A zone-less stored time is read as session-local wall-clock time.
        F.col("c.decided_at").cast("timestamp").alias("decided_at"),
        "decisions",
    )


def apply_reviews(quarantined: DataFrame, key_col: str, dataset: str, reviews: DataFrame) -> DataFrame:
    """Quarantine rows with their current review status (OPEN when unreviewed).

    reviews holds one row per (dataset, record_key) (resolve_reviews), so the
    left join never multiplies quarantine rows; a key shared by many
    quarantine rows gets the same decision on each.
    """
    r = reviews.filter(F.col("dataset") == dataset).select(
        F.col("record_key").alias(key_col), F.col("status").alias("_s"), F.col("notes").alias("_n"),
        F.col("decided_at").alias("reviewed_at"), F.coalesce("decisions", F.lit(0)).alias("_d"),
    )
    out = quarantined.join(r, key_col, "left")
    return (
        out.withColumn("resolution_status", F.coalesce("_s", F.lit("OPEN")))
        .withColumn("resolution_notes", F.col("_n"))
        .withColumn("review_decisions", F.coalesce("_d", F.lit(0)).cast("bigint"))
        .drop("_s", "_n", "_d")
    )


# Reference SQL (DuckDB dialect) of resolve_reviews over review_decisions.
RESOLVE_QUARANTINE_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, record_key ORDER BY decided_at DESC, decision_id DESC) AS rn,
         count(*) OVER (PARTITION BY dataset, record_key) AS decisions
  FROM review_decisions
)
SELECT dataset, record_key,
       CASE WHEN upper(trim(status)) IN ('OPEN', 'REVIEWED', 'FIXED', 'ACCEPTED') THEN upper(trim(status))
            ELSE 'INVALID' END AS status,
       notes, decided_at, decisions
FROM ranked WHERE rn = 1
"""
