"""Raw-layer ingest: one row per distinct record, keyed by a content hash.

A record's payload is its JSON object re-serialized with sorted keys and no
white space, and its hash is the SHA-256 of that text, so key order, spacing
and escaping never make two copies of one record look different. Among equal
hashes the copy from the smallest file name, then the earliest position, is
kept. The dedup is a single hash-partitioned aggregation: hashes are uniform,
so no key can be hot, and each task keeps only one winner per hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.context import RunContext
from rockledger.functions.text import canonical_json_from_maps, json_string, strip_ws

REGISTRY_RECORD_COLUMNS = [
    "licence", "location", "well_name", "uwi", "company", "field", "pool",
    "unit", "multi", "status", "status_date", "uwi_status", "uwi_date",
]


#: Filings that one task sorts at a time; about 130 MB of memory.
FILINGS_PER_TASK = 250_000


def hash_payload(payload: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 payload text."""
    return F.sha2(payload, 256)


def single_value(body: Column) -> Column:
    """Text of the one JSON value that `body` holds; NULL if it is cut off or more text follows.

    The body is read as the first of two array elements: only a complete value
    leaves the second one in its place.
    """
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(',"end"]')), "array<string>")
    return F.when((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == "end"), F.get(pair, F.lit(0)))


def _split_files(files: DataFrame, listed: Column, reason: Column) -> tuple[DataFrame, DataFrame]:
    judged = files.select("file_name", listed.alias("listed"), reason.alias("reason"))
    rejects = judged.filter(F.col("reason").isNotNull()).select("file_name", F.lit(None).cast("int").alias("pos"), "reason")
    elements = judged.filter(F.col("reason").isNull()).select(
        "file_name", F.posexplode(F.from_json("listed", "array<string>")).alias("pos", "element")
    )
    return elements, rejects


def explode_envelope(files: DataFrame, array_field: str) -> tuple[DataFrame, DataFrame]:
    """Elements of a named array inside each file's JSON object.

    Returns (elements, rejects). elements has file_name, pos (0-based) and
    element (the element's JSON text). A file without the array gives no
    rows; a body that is not one JSON object, or holds something else than an
    array under that name, is returned in rejects (file_name, pos NULL, reason).
    """
    read = files.select("file_name", single_value(F.col("body")).alias("value"))
    is_object = F.coalesce(F.col("value").startswith("{"), F.lit(False))
    listed = F.when(is_object, F.from_json("value", f"struct<{array_field}: string>").getField(array_field))
    reason = F.when(~is_object, F.lit("body is not a valid JSON object")).when(
        ~listed.startswith("["), F.lit(f"{array_field} is not an array")
    )
    return _split_files(read, listed, reason)


def explode_array(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Elements of each file's top-level JSON array; other bodies are rejects."""
    read = files.select("file_name", single_value(F.col("body")).alias("value"))
    is_array = F.coalesce(F.col("value").startswith("["), F.lit(False))
    return _split_files(read, F.col("value"), F.when(~is_array, F.lit("body is not a JSON array")))


def element_rejects(elements: DataFrame) -> DataFrame:
    """Array elements that are not JSON objects, which canonical_records() leaves out."""
    return elements.filter(F.from_json("element", "map<string,string>").isNull()).select(
        "file_name", "pos", F.lit("element is not a JSON object").alias("reason")
    )


def canonical_records(elements: DataFrame) -> DataFrame:
    """Add payload (canonical JSON) and record_hash to exploded elements."""
    # Parse each element once; the generator keeps the optimizer from
    # inlining the parsed maps back into the per-key lambda.
    parsed = elements.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    F.from_json("element", "map<string,string>").alias("_mt"),
                    F.from_json("element", "map<string,variant>").alias("_mv"),
                )
            )
        ),
    )
    with_payload = parsed.withColumn("payload", canonical_json_from_maps(F.col("_mt"), F.col("_mv"))).drop("_mt", "_mv")
    return with_payload.filter(F.col("payload").isNotNull()).withColumn(
        "record_hash", hash_payload(F.col("payload"))
    )


def first_copy_per_hash(records: DataFrame, order_cols: list[str], keep_cols: list[str]) -> DataFrame:
    """One row per record_hash: the copy that is smallest in order_cols."""
    winner = F.min(F.struct(*[F.col(c) for c in order_cols + keep_cols])).alias("w")
    out = records.groupBy("record_hash").agg(winner)
    return out.select("record_hash", *[F.col(f"w.{c}").alias(c) for c in order_cols + keep_cols])


def promoted_key(payload: Column, key: str) -> Column:
    """Text value of one payload key; NULL if absent or null, numbers as JSON text."""
    return F.try_element_at(F.from_json(payload, "map<string,string>"), F.lit(key))


def with_lineage(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Stamp batch id, UTC ingest time and pipeline version on every row."""
    return df.withColumns(
        {
            "batch_id": F.lit(ctx.batch_id),
            "ingested_at": F.lit(ctx.run_ts).cast("timestamp"),
            "pipeline_version": F.lit(ctx.pipeline_version),
        }
    )


def ingest_licence_files(files: DataFrame, ctx: RunContext) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw well records from approval JSON files.

    Returns (raw_wells, rejects, all_records): raw_wells has one row per
    distinct record, rejects every file or element that could not be read, and
    all_records every parsed element (for load counts).
    """
    elements, rejects = explode_envelope(files, "well_licences")
    records = canonical_records(elements)
    kept = first_copy_per_hash(records, ["file_name", "pos"], ["payload"])
    m = F.from_json(F.col("payload"), "map<string,string>")
    raw = kept.select(
        "record_hash",
        "payload",
        F.col("file_name").alias("source_file"),
        F.try_element_at(m, F.lit("licence_id")).alias("licence_id"),
        F.try_element_at(m, F.lit("uwi")).alias("uwi"),
    )
    return with_lineage(raw, ctx), rejects.unionByName(element_rejects(elements)), records


def licence_block_records(blocks: DataFrame) -> DataFrame:
    """Licence blocks read from report pages, with the payload and hash that a file's record of equal content has."""
    text = {c: F.coalesce(json_string(F.col(c)), F.lit("null")) for c in ("licence_id", "raw_block", "uwi")}
    parts = [part for c, value in text.items() for part in (F.lit(f',"{c}":'), value)]
    payload = F.concat(F.lit("{"), F.substring(F.concat(*parts), 2, 1 << 30), F.lit("}"))
    return blocks.withColumn("payload", payload).withColumn("record_hash", hash_payload(F.col("payload")))


def raw_wells_from_blocks(records: DataFrame, ctx: RunContext) -> DataFrame:
    """Raw well records from report pages: one row per distinct record, from its first report."""
    kept = first_copy_per_hash(records, ["doc_id", "block_no"], ["payload", "licence_id", "uwi"])
    return with_lineage(kept.select("record_hash", "payload", F.col("doc_id").alias("source_file"), "licence_id", "uwi"), ctx)


def merge_well_sources(from_pages: DataFrame, from_files: DataFrame) -> DataFrame:
    """One row per distinct well record of either source, with flags that tell which hold it."""
    columns = ["record_hash", "payload", "licence_id", "uwi"]
    both = from_pages.select(*columns, F.lit(True).alias("page")).union(from_files.select(*columns, F.lit(False).alias("page")))
    same = [F.first(c).alias(c) for c in columns[1:]]
    return both.groupBy("record_hash").agg(*same, F.bool_or("page").alias("in_pages"), F.bool_or(~F.col("page")).alias("in_files"))


def ingest_spill_files(files: DataFrame, ctx: RunContext) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw spill records from spill JSON arrays, with promoted text keys."""
    elements, rejects = explode_array(files)
    records = canonical_records(elements)
    kept = first_copy_per_hash(records, ["file_name", "pos"], ["payload"])
    m = F.from_json(F.col("payload"), "map<string,string>")
    raw = kept.select(
        "record_hash",
        "payload",
        F.col("file_name").alias("source_file"),
        F.try_element_at(m, F.lit("spill_no")).alias("spill_no"),
        F.try_element_at(m, F.lit("spill_date")).alias("spill_date_raw"),
        F.try_element_at(m, F.lit("company")).alias("company_raw"),
    )
    return with_lineage(raw, ctx), rejects.unionByName(element_rejects(elements)), records


def registry_payload(rows: DataFrame) -> Column:
    """Canonical JSON of a registry row's thirteen record columns (NULLs omitted), written in one go."""
    return F.to_json(F.struct(*[rows[c] for c in sorted(REGISTRY_RECORD_COLUMNS)]), {"ignoreNullFields": "true"})


def registry_records(rows: DataFrame) -> DataFrame:
    """Every registry row with its payload and record_hash."""
    payload = registry_payload(rows)
    return rows.withColumn("payload", payload).withColumn("record_hash", hash_payload(F.col("payload")))


def filing_tasks(rows: DataFrame) -> int | None:
    """Number of tasks that can each sort their share of the filings in memory; None if Spark's own number will do."""
    tasks = rows.count() // FILINGS_PER_TASK + 1
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None


def deal_by_well(rows: DataFrame) -> DataFrame:
    """Bring the filings of each well together, in more tasks the more filings there are.

    Each task then sorts its share in memory, however large the registry. A
    small one is left to Spark's own partition sizes.
    """
    tasks = filing_tasks(rows)
    return rows.repartition(tasks, "uwi") if tasks else rows.repartition("uwi")


def ingest_registry_rows(rows: DataFrame, ctx: RunContext) -> DataFrame:
    """Raw registry records: one row per distinct content, first filing wins.

    Equal content means equal hash, so rows are grouped by the thirteen
    record columns themselves (NULLs compare equal) and the payload and its
    hash are built after the shuffle, once per distinct record, by all
    post-shuffle tasks in parallel. Few rows are copies, so they are dealt by well
    without grouping them first: a well's filings compress well together, and tables with
    one row per well need no further shuffle.
    """
    cols = REGISTRY_RECORD_COLUMNS
    by_well = ["uwi", *(c for c in cols if c != "uwi")]
    kept = deal_by_well(rows).groupBy(*by_well).agg(F.min(F.struct("source_file", "row_id")).alias("w"))
    kept = kept.select(*cols, F.col("w.source_file").alias("source_file"), F.col("w.row_id").alias("row_id"))
    recs = registry_records(kept)
    raw = recs.select(
        "record_hash", "payload", "row_id", "source_file",
        "licence", "uwi", "company", "status",
        *[F.col(c).alias(f"rec_{c}") for c in cols],
    )
    return with_lineage(raw, ctx)


# Reference SQL (DuckDB dialect): the canonical record text of every registry
# row (sorted keys, NULL columns left out), its hash, and its rank among
# copies of the same content (first file, then first row wins).
REGISTRY_RECORDS_SQL = r"""
records AS (
  SELECT *, sha256(payload) AS record_hash,
         row_number() OVER (PARTITION BY payload ORDER BY source_file, row_id) AS copy_no
  FROM (
    SELECT *, '{' || concat_ws(',',
        CASE WHEN company IS NOT NULL THEN '"company":' || to_json(company) END,
        CASE WHEN field IS NOT NULL THEN '"field":' || to_json(field) END,
        CASE WHEN licence IS NOT NULL THEN '"licence":' || to_json(licence) END,
        CASE WHEN location IS NOT NULL THEN '"location":' || to_json(location) END,
        CASE WHEN multi IS NOT NULL THEN '"multi":' || to_json(multi) END,
        CASE WHEN pool IS NOT NULL THEN '"pool":' || to_json(pool) END,
        CASE WHEN status IS NOT NULL THEN '"status":' || to_json(status) END,
        CASE WHEN status_date IS NOT NULL THEN '"status_date":' || to_json(status_date) END,
        CASE WHEN unit IS NOT NULL THEN '"unit":' || to_json(unit) END,
        CASE WHEN uwi IS NOT NULL THEN '"uwi":' || to_json(uwi) END,
        CASE WHEN uwi_date IS NOT NULL THEN '"uwi_date":' || to_json(uwi_date) END,
        CASE WHEN uwi_status IS NOT NULL THEN '"uwi_status":' || to_json(uwi_status) END,
        CASE WHEN well_name IS NOT NULL THEN '"well_name":' || to_json(well_name) END
      ) || '}' AS payload
    FROM registry_rows)
)
"""

INGEST_REGISTRY_ROWS_SQL = "WITH " + REGISTRY_RECORDS_SQL + r"""
SELECT record_hash, payload, row_id, source_file, licence, uwi, company, status
FROM records WHERE copy_no = 1
"""

# Payload keys licence, uwi, company and status of each raw registry record.
REGISTRY_PROMOTED_KEYS_SQL = "WITH " + REGISTRY_RECORDS_SQL + r"""
SELECT record_hash, licence, uwi, company, status FROM records WHERE copy_no = 1
"""
