"""Approval reports: page assembly, licence blocks and report metadata.

The input is decoded page text, one row per (doc_id, page_no). A report is
assembled once (one shuffle on doc_id); blocks and metadata are narrow
projections over the assembled text, so one report never meets another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rockledger.functions.codes import EXTRACT_UWI_PATTERN, LICENCE_NUMBER, WORD_CHAR
from rockledger.functions.text import SQL_WS_CLASS, collapse_ws, has_text, sql_strip, strip_ws

TITLE_PATTERN = r"New Well.*?Approvals"
REPORT_DATE_PATTERN = (
    WORD_CHAR + r"+ " + WORD_CHAR + r"+ [0-9]{1,2}, [0-9]{4}.*?(AM|PM)"
)


def assemble_reports(pages: DataFrame) -> DataFrame:
    """One normalized text per report.

    Pages with NULL or blank text are skipped; the rest are joined in page
    order with a newline, every white-space run becomes one space and the
    ends are trimmed. Reports left without text get text '' and
    has_text false rather than being dropped.
    """
    used = has_text("text")
    grouped = pages.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("page_count"),
        F.count(F.when(used, F.lit(1))).alias("text_pages"),
        F.array_sort(
            F.collect_list(F.when(used, F.struct(F.col("page_no"), F.col("text"))))
        ).alias("parts"),
    )
    text = collapse_ws(F.array_join(F.col("parts.text"), "\n"))
    return grouped.select(
        "doc_id",
        text.alias("text"),
        "page_count",
        "text_pages",
        (text != "").alias("has_text"),
    )


def licence_blocks(reports: DataFrame) -> DataFrame:
    """Cut each report before every whole-word five-digit number.

    Text before the first cut is dropped and the last block runs to the end,
    so page headers and footers stay in the block before them. Returns
    doc_id, block_no (1-based), licence_id, uwi and raw_block.
    """
    pieces = F.split(F.col("text"), f"(?={LICENCE_NUMBER})", -1)
    anchored = F.filter(pieces, lambda p: p.rlike("^" + LICENCE_NUMBER))
    exploded = reports.select("doc_id", F.posexplode(anchored).alias("pos", "piece"))
    block = strip_ws("piece")
    uwi = F.regexp_extract(block, EXTRACT_UWI_PATTERN, 0)
    return exploded.select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("block_no"),
        F.regexp_extract(block, LICENCE_NUMBER, 0).alias("licence_id"),
        F.when(uwi != "", uwi).alias("uwi"),
        block.alias("raw_block"),
    ).filter(F.col("licence_id") != "")


def report_metadata(reports: DataFrame) -> DataFrame:
    """Title (shortest 'New Well…Approvals', else UNKNOWN) and raw report time."""
    title = F.regexp_extract("text", TITLE_PATTERN, 0)
    when_raw = F.regexp_extract("text", REPORT_DATE_PATTERN, 0)
    return reports.select(
        "doc_id",
        F.when(title != "", title).otherwise(F.lit("UNKNOWN")).alias("report_title"),
        F.when(when_raw != "", when_raw).alias("report_date_raw"),
    )


def report_week_ending(report_date_raw) -> F.Column:
    """Date named in a raw report time such as 'Monday January 28, 2019 11:56 AM'."""
    c = F.col(report_date_raw) if isinstance(report_date_raw, str) else report_date_raw
    pat = "^" + WORD_CHAR + r"+ (" + WORD_CHAR + r"+) ([0-9]{1,2}), ([0-9]{4})"
    month = F.regexp_extract(c, pat, 1)
    day = F.regexp_extract(c, pat, 2)
    year = F.regexp_extract(c, pat, 3)
    return F.when(month != "", F.try_to_date(F.concat_ws(" ", month, day, year), "MMMM d yyyy"))


def weekly_approval_counts(blocks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Licences, blocks and wells per report week; undated reports are left out."""
    weeks = metadata.select("doc_id", report_week_ending("report_date_raw").alias("week_ending")).filter(
        F.col("week_ending").isNotNull()
    )
    joined = blocks.join(weeks, "doc_id")
    return joined.groupBy("week_ending").agg(
        F.countDistinct("licence_id").alias("licences"),
        F.count(F.lit(1)).alias("blocks"),
        F.countDistinct("uwi").alias("wells"),
    )


def licence_report_json(reports: DataFrame, blocks: DataFrame, metadata: DataFrame) -> DataFrame:
    """One JSON document per report with text: metadata plus its licence records."""
    recs = blocks.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("block_no", "licence_id", "uwi", "raw_block"))).alias("recs")
    )
    docs = reports.filter("has_text").select("doc_id").join(metadata, "doc_id").join(recs, "doc_id", "left")
    licences = F.transform(
        F.coalesce(F.col("recs"), F.array().cast(recs.schema["recs"].dataType)),
        lambda r: F.struct(r["licence_id"].alias("licence_id"), r["uwi"].alias("uwi"), r["raw_block"].alias("raw_block")),
    )
    doc = F.struct(
        F.struct("report_title", "report_date_raw").alias("report_metadata"),
        licences.alias("well_licences"),
    )
    return docs.select(
        "doc_id",
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("body"),
        F.size(licences).cast("bigint").alias("record_count"),
    )


# Reference SQL (DuckDB dialect) of assemble_reports.
ASSEMBLE_LICENCE_REPORTS_SQL = f"""
WITH p AS (
  SELECT doc_id, page_no, text, coalesce({sql_strip("text")} <> '', false) AS used FROM licence_pages
),
joined AS (
  SELECT doc_id, count(*) AS page_count, count(*) FILTER (WHERE used) AS text_pages,
         coalesce(string_agg(text, chr(10) ORDER BY page_no) FILTER (WHERE used), '') AS raw
  FROM p GROUP BY doc_id
),
collapsed AS (
  SELECT *, {sql_strip(f"regexp_replace(raw, '{SQL_WS_CLASS}+', ' ', 'g')")} AS text FROM joined
)
SELECT doc_id, text, page_count, text_pages, text <> '' AS has_text FROM collapsed
"""

# Reference SQL (DuckDB dialect) of report_metadata over the assembled text.
LICENCE_REPORT_METADATA_SQL = "WITH r AS (" + ASSEMBLE_LICENCE_REPORTS_SQL + r"""),
m AS (
  SELECT doc_id,
         regexp_extract(text, 'New Well.*?Approvals', 0) AS title,
         regexp_extract(text, '[\p{L}\p{N}_]+ [\p{L}\p{N}_]+ [0-9]{1,2}, [0-9]{4}.*?(AM|PM)', 0) AS when_raw
  FROM r
)
SELECT doc_id, CASE WHEN title <> '' THEN title ELSE 'UNKNOWN' END AS report_title,
       CASE WHEN when_raw <> '' THEN when_raw END AS report_date_raw
FROM m
"""

# Reference SQL (DuckDB dialect) of licence_blocks. RE2 has no look-around, so
# every whole-word five-digit number gets a \x01 mark in front of it; one
# pass can consume the separator its right neighbour needs, so a second pass
# marks the numbers the first one skipped. The marked text is then split.
_NUMBER_IN_WORDS = r"(^|[^\p{L}\p{N}_\x01])([0-9]{5})([^\p{L}\p{N}_]|$)"
EXTRACT_LICENCE_RECORDS_SQL = "WITH r AS (" + ASSEMBLE_LICENCE_REPORTS_SQL + f"""),
marked AS (
  SELECT doc_id, regexp_replace(regexp_replace(text, '{_NUMBER_IN_WORDS}', '\\1' || chr(1) || '\\2\\3', 'g'),
                                '{_NUMBER_IN_WORDS}', '\\1' || chr(1) || '\\2\\3', 'g') AS m
  FROM r
),
pieces AS (
  SELECT doc_id, string_split(m, chr(1))[2:] AS ps FROM marked
),
numbered AS (
  SELECT doc_id, unnest(range(1, len(ps) + 1)) AS block_no, unnest(ps) AS piece FROM pieces
),
blocks AS (
  SELECT doc_id, block_no, {sql_strip("piece")} AS raw_block FROM numbered
)
SELECT doc_id, CAST(block_no AS INTEGER) AS block_no,
       regexp_extract(raw_block, '{_NUMBER_IN_WORDS}', 2) AS licence_id,
       CASE WHEN regexp_extract(raw_block, '[0-9]{{3}}\\.[0-9]{{2}}-[0-9]{{2}}-[0-9]{{3}}-[0-9]{{2}}W1\\.[0-9]{{2}}', 0) <> ''
            THEN regexp_extract(raw_block, '[0-9]{{3}}\\.[0-9]{{2}}-[0-9]{{2}}-[0-9]{{3}}-[0-9]{{2}}W1\\.[0-9]{{2}}', 0) END AS uwi,
       raw_block
FROM blocks
WHERE regexp_extract(raw_block, '{_NUMBER_IN_WORDS}', 2) <> ''
"""

# Reference SQL (DuckDB dialect) of weekly_approval_counts.
_REPORT_DAY = r"^[\p{L}\p{N}_]+ ([\p{L}\p{N}_]+) ([0-9]{1,2}), ([0-9]{4})"
WEEKLY_APPROVAL_COUNTS_SQL = (
    "WITH b AS (" + EXTRACT_LICENCE_RECORDS_SQL + "),\nmd AS (" + LICENCE_REPORT_METADATA_SQL + f"""),
w AS (
  SELECT doc_id,
         CAST(try_strptime(regexp_extract(report_date_raw, '{_REPORT_DAY}', 1) || ' '
                           || lpad(regexp_extract(report_date_raw, '{_REPORT_DAY}', 2), 2, '0') || ' '
                           || regexp_extract(report_date_raw, '{_REPORT_DAY}', 3), '%B %d %Y') AS DATE) AS week_ending
  FROM md
)
SELECT week_ending, count(DISTINCT licence_id) AS licences, count(*) AS blocks, count(DISTINCT uwi) AS wells
FROM b JOIN w USING (doc_id) WHERE week_ending IS NOT NULL GROUP BY week_ending
""")
