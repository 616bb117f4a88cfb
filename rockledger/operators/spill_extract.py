"""Spill reports: records from extracted table cells or from word boxes.

Pages are independent, so every step is keyed by (doc_id, page_no) or
finer; the only shuffles group words into lines and pick, per page, which
of the two extractions to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rockledger.functions.codes import SPILL_DATE_PREFIX, SPILL_LSD_PREFIX
from rockledger.functions.numbers import extractor_number, extractor_number_or_null
from rockledger.functions.text import SQL_WS_CLASS, WS_RUN, sql_strip, strip_ws

MEASURES = ["oil_vol", "sw_vol", "other_vol", "recovered_vol", "total_area", "off_lease_area"]
TEXT_FIELDS = ["spill_no", "spill_date", "company", "source", "cause"]


def clean_cell_numbers(cells: DataFrame) -> DataFrame:
    """Numbers of cells 7-12 of every row with at least 12 cells (n7..n12)."""
    return cells.filter(F.size("cells") >= 12).select(
        "doc_id", "page_no", "row_no",
        *[extractor_number(F.get(F.col("cells"), i - 1)).alias(f"n{i}") for i in range(7, 13)],
    )


def spills_from_cells(cells: DataFrame) -> DataFrame:
    """Spill records from table rows: trim cells, drop header and empty-date rows, pad to 12."""
    norm = F.transform(
        "cells", lambda c: F.when(c.isNull() | (strip_ws(c) == ""), F.lit("N/A")).otherwise(strip_ws(c))
    )
    rows = cells.select("doc_id", "page_no", "row_no", norm.alias("c"))
    padded = F.slice(
        F.concat(F.col("c"), F.array_repeat(F.lit("N/A"), F.greatest(F.lit(12) - F.size("c"), F.lit(0)))),
        1,
        12,
    )
    rows = rows.filter(
        ~F.lower(F.get(F.col("c"), 0)).contains("spill")
        & (F.coalesce(F.get(F.col("c"), 1), F.lit("N/A")) != "N/A")
    ).select("doc_id", "page_no", "row_no", padded.alias("c"))
    loc = F.get(F.col("c"), 5)
    return rows.select(
        "doc_id", "page_no", "row_no",
        *[F.get(F.col("c"), i).alias(name) for i, name in enumerate(TEXT_FIELDS)],
        F.when(loc == "N/A", loc).otherwise(F.regexp_replace(loc, WS_RUN, "")).alias("location_lsd"),
        *[extractor_number(F.get(F.col("c"), 6 + i)).alias(m) for i, m in enumerate(MEASURES)],
        F.col("page_no").alias("page_source"),
    )


def word_lines(words: DataFrame, min_top: float = 160.0, band: float = 3.0) -> DataFrame:
    """Group words below the header into lines by vertical band, ordered by x0."""
    kept = words.filter(F.col("top") > min_top).withColumn(
        "band", (F.floor(F.col("top") / band) * band).cast("double")
    )
    lines = kept.groupBy("doc_id", "page_no", "band").agg(
        F.array_sort(F.collect_list(F.struct("x0", "text"))).alias("w")
    )
    return lines.select("doc_id", "page_no", "band", F.col("w.text").alias("tokens"))


def spills_from_lines(lines: DataFrame, location_prefix: str = SPILL_LSD_PREFIX) -> DataFrame:
    """Parse one spill per word line, anchored on its first date token.

    Earlier tokens form the spill number; the next three are company, source
    and cause; the location is the first later token that starts like a
    legal subdivision; the numbers after it (or after the cause) fill the six
    measures, padded with 0. Lines without a date or with fewer than three
    tokens after it, and lines whose oil volume exceeds 1,000,000, are dropped.
    """
    t = F.col("tokens")
    date_pos = F.array_position(F.transform(t, lambda x: x.rlike(SPILL_DATE_PREFIX)), True)
    step1 = lines.select("doc_id", "page_no", "band", "tokens", date_pos.cast("int").alias("dp")).filter(F.col("dp") > 0)
    rest = F.slice(t, F.col("dp") + 1, F.greatest(F.size(t) - F.col("dp"), F.lit(0)))
    head = F.slice(t, 1, F.greatest(F.col("dp") - 1, F.lit(0)))
    step2 = step1.select(
        "doc_id", "page_no", "band",
        F.when(F.col("dp") > 1, F.array_join(head, " ")).otherwise(F.lit("N/A")).alias("spill_no"),
        F.get(t, F.col("dp") - 1).alias("spill_date"),
        rest.alias("rest"),
    ).filter(F.size("rest") >= 3)
    r = F.col("rest")
    loc_pos = F.array_position(F.transform(r, lambda x: x.rlike(location_prefix)), True)
    step3 = step2.select("*", loc_pos.cast("int").alias("lp"))
    start = F.when(F.col("lp") > 0, F.col("lp") + 1).otherwise(F.lit(4))
    num_tokens = F.slice(r, start, F.greatest(F.size(r) - start + 1, F.lit(0)))
    nums = F.filter(F.transform(num_tokens, extractor_number_or_null), lambda x: x.isNotNull())
    padded = F.concat(nums, F.array_repeat(F.lit(0.0), F.greatest(F.lit(6) - F.size(nums), F.lit(0))))
    out = step3.select(
        "doc_id", "page_no", "band", "spill_no", "spill_date",
        F.get(r, 0).alias("company"),
        F.get(r, 1).alias("source"),
        F.get(r, 2).alias("cause"),
        F.when(F.col("lp") > 0, F.get(r, F.col("lp") - 1)).otherwise(F.lit("N/A")).alias("location_lsd"),
        padded.alias("n"),
    )
    out = out.select(
        "doc_id", "page_no", "band", "spill_no", "spill_date", "company", "source", "cause", "location_lsd",
        *[F.get(F.col("n"), i).alias(m) for i, m in enumerate(MEASURES)],
    )
    return out.filter(~(F.col("oil_vol") > 1_000_000))


def spills_with_fallback(cell_rows: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Per page, the cell rows if there are any, else the word-line rows."""
    cols = ["doc_id", "page_no", "origin", *TEXT_FIELDS, "location_lsd", *MEASURES]
    from_cells = cell_rows.withColumn("origin", F.lit("cells")).select(*cols)
    pages = cell_rows.select("doc_id", "page_no").distinct()
    from_words = (
        line_rows.join(pages, ["doc_id", "page_no"], "left_anti").withColumn("origin", F.lit("words")).select(*cols)
    )
    return from_cells.unionByName(from_words)


def spill_report_json(records: DataFrame) -> DataFrame:
    """One JSON array per spill report, in page and row order."""
    rec = F.struct(
        *[F.col(c) for c in TEXT_FIELDS], F.col("location_lsd"),
        *[F.col(m) for m in MEASURES], F.col("page_no").alias("page_source"),
    )
    grouped = records.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("page_no").alias("_p"), rec.alias("r")))).alias("rs")
    )
    return grouped.select(
        "doc_id", F.to_json(F.col("rs.r"), {"ignoreNullFields": "false"}).alias("body")
    )


# Reference SQL (DuckDB dialect, raw tables as views) used by the tests.

SPILL_WORD_LINES_SQL = r"""
SELECT doc_id, page_no, floor(top / 3) * 3 AS band, list(text ORDER BY x0, text) AS tokens
FROM spill_words WHERE top > 160
GROUP BY doc_id, page_no, floor(top / 3) * 3
"""

CLEAN_SPILL_NUMBERS_SQL = r"""
SELECT doc_id, page_no, row_no,
""" + ",\n".join(
    f"  coalesce(CASE WHEN regexp_full_match(regexp_replace(cells[{i}], '[^0-9.]', '', 'g'), '[0-9]+\\.?[0-9]*|\\.[0-9]+')"
    f" THEN CAST(regexp_replace(cells[{i}], '[^0-9.]', '', 'g') AS DOUBLE) END, 0.0) AS n{i}"
    for i in range(7, 13)
) + r"""
FROM spill_cells WHERE len(cells) >= 12
"""

# Cell text to a number as the extractor reads it (digits and dots kept,
# anything else that is not a number gives 0), in DuckDB SQL.
def _sql_cell_number(cell: str) -> str:
    kept = f"regexp_replace({cell}, '[^0-9.]', '', 'g')"
    return (f"coalesce(CASE WHEN regexp_full_match({kept}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') "
            f"THEN CAST({kept} AS DOUBLE) END, 0.0)")


SPILL_CELL_ROWS_SQL = f"""
WITH t AS (
  SELECT doc_id, page_no, row_no,
         list_transform(cells, lambda x: CASE WHEN x IS NULL OR {sql_strip("x")} = '' THEN 'N/A'
                                              ELSE {sql_strip("x")} END) AS c
  FROM spill_cells
),
kept AS (
  SELECT doc_id, page_no, row_no,
         CASE WHEN len(c) >= 12 THEN c[1:12]
              ELSE list_concat(c, list_transform(range(12 - len(c)), lambda i: 'N/A')) END AS c
  FROM t
  WHERE NOT contains(lower(c[1]), 'spill') AND coalesce(c[2], 'N/A') <> 'N/A'
)
SELECT doc_id, page_no, row_no, c[1] AS spill_no, c[2] AS spill_date, c[3] AS company, c[4] AS source,
       c[5] AS cause,
       CASE WHEN c[6] = 'N/A' THEN c[6] ELSE regexp_replace(c[6], '{SQL_WS_CLASS}+', '', 'g') END AS location_lsd,
""" + ",\n".join(f"       {_sql_cell_number(f'c[{7 + i}]')} AS {m}" for i, m in enumerate(MEASURES)) + """,
       page_no AS page_source
FROM kept
"""

# Reference SQL (DuckDB dialect) of spills_from_lines over the word lines.
SPILL_LINE_RECORDS_SQL = "WITH lines AS (" + SPILL_WORD_LINES_SQL + r"""),
dated AS (
  SELECT doc_id, page_no, band, tokens,
         list_position(list_transform(tokens, lambda x: regexp_matches(x, '^[0-9]{2}-[A-Z]{3}-[0-9]{2}')), true) AS dp
  FROM lines
),
split AS (
  SELECT doc_id, page_no, band,
         CASE WHEN dp > 1 THEN array_to_string(tokens[1:dp - 1], ' ') ELSE 'N/A' END AS spill_no,
         tokens[dp] AS spill_date, tokens[dp + 1:] AS rest
  FROM dated WHERE dp > 0
),
located AS (
  SELECT *, list_position(list_transform(rest, lambda x: regexp_matches(x, '^[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}')), true) AS lp
  FROM split WHERE len(rest) >= 3
),
numbered AS (
  SELECT *, list_transform(
           list_filter(
             list_transform(CASE WHEN lp > 0 THEN rest[lp + 1:] ELSE rest[4:] END,
                            lambda x: regexp_replace(x, '[^0-9.]', '', 'g')),
             lambda x: regexp_full_match(x, '[0-9]+\.?[0-9]*|\.[0-9]+')),
           lambda x: CAST(x AS DOUBLE)) AS nums
  FROM located
)
SELECT doc_id, page_no, band, spill_no, spill_date, rest[1] AS company, rest[2] AS source, rest[3] AS cause,
       CASE WHEN lp > 0 THEN rest[lp] ELSE 'N/A' END AS location_lsd,
       coalesce(nums[1], 0.0) AS oil_vol, coalesce(nums[2], 0.0) AS sw_vol, coalesce(nums[3], 0.0) AS other_vol,
       coalesce(nums[4], 0.0) AS recovered_vol, coalesce(nums[5], 0.0) AS total_area,
       coalesce(nums[6], 0.0) AS off_lease_area
FROM numbered WHERE coalesce(nums[1], 0.0) <= 1000000
"""

# Reference SQL (DuckDB dialect) of spills_with_fallback: cell rows where a
# page has any, word-line rows for the other pages.
_FALLBACK_COLUMNS = ", ".join(["spill_no", "spill_date", "company", "source", "cause", "location_lsd", *MEASURES])
EXTRACT_SPILL_RECORDS_SQL = (
    "WITH cells AS (" + SPILL_CELL_ROWS_SQL + "),\nwords AS (" + SPILL_LINE_RECORDS_SQL + ")\n"
    f"SELECT doc_id, page_no, 'cells' AS origin, {_FALLBACK_COLUMNS} FROM cells\n"
    "UNION ALL\n"
    f"SELECT doc_id, page_no, 'words' AS origin, {_FALLBACK_COLUMNS} FROM words w\n"
    "WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.doc_id = w.doc_id AND c.page_no = w.page_no)\n"
)
