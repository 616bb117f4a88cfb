"""Parse licence block text into the fourteen approval fields.

A block reads
  <licence> <well name…> <class> <dd-MON-yy> <type> <licensee…> <location>
  <coordinates…> <uwi> <depth> [<formation>] <elevation> <rig…> [<rig no>]
and the UWI is the anchor: the text is split around its first match and
each side is read by token positions. Every step is a column expression
computed in successive projections, so the parse runs inside whole-stage
code generation apart from the array lambdas, with no Python in the path.

Status is FAILED for an empty block, a block without a UWI or nothing left
of the UWI; PARTIAL when the licensee is missing (empty notes) or a number
or date does not parse (notes say which); SUCCESS otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.functions.codes import (
    BLOCK_DATE_PREFIX,
    FORMATIONS,
    UWI_PATTERN,
    WELL_CLASSES,
    WELL_LSD_PREFIX,
)
from rockledger.functions.dates import parse_day_mon_yy
from rockledger.functions.numbers import INTEGER, parse_number
from rockledger.functions.text import strip_ws, tokens

PARSED_FIELDS = [
    "licence_id", "well_name", "well_class", "issued_date", "well_type_code",
    "licensee", "surface_location", "coordinates", "uwi", "total_depth_m",
    "formation", "ground_elevation_m", "drilling_rig", "rig_no",
    "parse_status", "parse_notes",
]


def _join(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.array_join(arr, " "))


def _slice(arr: Column, start: Column, length: Column) -> Column:
    return F.slice(arr, start, F.greatest(length, F.lit(0)))


def parse_well_blocks(df: DataFrame, block_col: str = "raw_block", fallback_licence: str | None = None) -> DataFrame:
    """Add the parsed fields to every row; the original columns are kept."""
    src = list(df.columns)
    b = strip_ws(F.col(block_col))
    step = df.select(
        *src,
        b.alias("_b"),
        F.regexp_extract(b, UWI_PATTERN, 0).alias("_uwi"),
        F.regexp_extract(b, f"(?s)^(.*?){UWI_PATTERN}", 1).alias("_left"),
        F.regexp_extract(b, f"(?s)^.*?{UWI_PATTERN}(.*)$", 1).alias("_right"),
    )

    # Right of the UWI: [depth] formation [elevation] rig… [rig no].
    rt0 = tokens(F.col("_right"))
    step = step.select("*", rt0.alias("_rt0"))
    last = F.get(F.col("_rt0"), F.size("_rt0") - 1)
    pop = (F.size("_rt0") > 0) & last.rlike(INTEGER)
    step = step.select(
        "*",
        F.when(pop, last.try_cast("int")).alias("_rig_no"),
        F.when(pop, F.slice(F.col("_rt0"), 1, F.size("_rt0") - 1)).otherwise(F.col("_rt0")).alias("_rt"),
    )
    lower_formations = [f.lower() for f in FORMATIONS]
    canon = F.create_map(*[x for f in FORMATIONS for x in (F.lit(f.lower()), F.lit(f))])
    rt = F.col("_rt")
    fi = F.array_position(F.transform(rt, lambda t: F.lower(t).isin(lower_formations)), True)
    step = step.select("*", fi.cast("int").alias("_fi"))
    fi = F.col("_fi")
    depth_tok = F.when(fi > 1, F.get(rt, fi - 2))
    elev_tok = F.when((fi > 0) & (fi < F.size(rt)), F.get(rt, fi))
    rig_name = F.when(fi == 0, F.array_join(rt, " ")).when(
        fi + 2 <= F.size(rt), F.array_join(_slice(rt, fi + 2, F.size(rt) - fi - 1), " ")
    )
    step = step.select(
        "*",
        F.when(fi > 0, F.try_element_at(canon, F.lower(F.get(rt, fi - 1)))).alias("_formation"),
        depth_tok.alias("_depth_tok"),
        elev_tok.alias("_elev_tok"),
        parse_number(depth_tok).alias("_depth"),
        parse_number(elev_tok).alias("_elev"),
        rig_name.alias("_rig"),
    )

    # Left of the UWI: licence, then name, class, date, type, licensee, location, coordinates.
    lt0 = tokens(F.col("_left"))
    step = step.select("*", lt0.alias("_lt0"))
    rest = F.slice(F.col("_lt0"), 2, F.greatest(F.size("_lt0") - 1, F.lit(0)))
    step = step.select("*", F.get(F.col("_lt0"), 0).alias("_licence"), rest.alias("_rest"))
    r = F.col("_rest")
    di = F.array_position(F.transform(r, lambda t: t.rlike(BLOCK_DATE_PREFIX)), True)
    li = F.array_position(F.transform(r, lambda t: t.rlike(WELL_LSD_PREFIX)), True)
    step = step.select("*", di.cast("int").alias("_di"), li.cast("int").alias("_li"))
    di, li = F.col("_di"), F.col("_li")
    date_tok = F.when(di > 0, F.get(r, di - 1))
    class_tok = F.when(di > 1, F.get(r, di - 2))
    step = step.select(
        "*",
        date_tok.alias("_date_tok"),
        parse_day_mon_yy(date_tok).alias("_issued"),
        F.when(class_tok.isin(WELL_CLASSES), class_tok).alias("_class"),
        F.when((di > 0) & (di < F.size(r)), F.get(r, di)).alias("_type"),
        F.when(li > 0, F.get(r, li - 1)).alias("_lsd"),
    )
    tci = F.array_position(r, F.col("_type")).cast("int")
    licensee = F.when(
        F.col("_type").isNotNull() & (li > 0), _join(_slice(r, tci + 1, li - tci - 1))
    )
    wci = F.array_position(r, F.col("_class")).cast("int")
    well_name = F.when(F.col("_class").isNotNull(), _join(_slice(r, F.lit(1), wci - 1)))
    coords = F.when((li > 0) & (li < F.size(r)), _join(_slice(r, li + 1, F.size(r) - li)))
    step = step.select("*", licensee.alias("_licensee"), well_name.alias("_name"), coords.alias("_coords"))

    notes = F.array_compact(
        F.array(
            F.when(F.col("_depth_tok").isNotNull() & F.col("_depth").isNull(), F.concat(F.lit("depth is no number: "), F.col("_depth_tok"))),
            F.when(F.col("_elev_tok").isNotNull() & F.col("_elev").isNull(), F.concat(F.lit("elevation is no number: "), F.col("_elev_tok"))),
            F.when(F.col("_date_tok").isNotNull() & F.col("_issued").isNull(), F.concat(F.lit("no such date: "), F.col("_date_tok"))),
        )
    )
    empty = F.col(block_col).isNull() | (F.col("_b") == "")
    no_uwi = F.col("_uwi") == ""
    no_left = F.size("_lt0") == 0
    missing = F.col("_licensee").isNull() | (F.coalesce(F.col("_licence"), F.lit("")) == "")
    status = (
        F.when(empty | no_uwi | no_left, F.lit("FAILED"))
        .when(missing | (F.size(notes) > 0), F.lit("PARTIAL"))
        .otherwise(F.lit("SUCCESS"))
    )
    parse_notes = (
        F.when(empty, F.lit("block has no text"))
        .when(no_uwi, F.lit("block names no well"))
        .when(no_left, F.lit("block starts with its UWI"))
        .when(missing, F.lit(""))
        .otherwise(F.array_join(notes, "; "))
    )
    right_ok = ~(empty | no_uwi)
    left_ok = right_ok & ~no_left

    def right(c):
        return F.when(right_ok, c)

    def left(c):
        return F.when(left_ok, c)

    licence = left(F.col("_licence"))
    if fallback_licence is not None:
        licence = F.coalesce(F.when(licence != "", licence), F.col(fallback_licence))
    fields = [
        licence.alias("licence_id"),
        left(F.col("_name")).alias("well_name"),
        left(F.col("_class")).alias("well_class"),
        left(F.col("_issued")).alias("issued_date"),
        left(F.col("_type")).alias("well_type_code"),
        left(F.col("_licensee")).alias("licensee"),
        left(F.col("_lsd")).alias("surface_location"),
        left(F.col("_coords")).alias("coordinates"),
        right(F.col("_uwi")).alias("uwi"),
        right(F.col("_depth")).alias("total_depth_m"),
        right(F.col("_formation")).alias("formation"),
        right(F.col("_elev")).alias("ground_elevation_m"),
        right(F.col("_rig")).alias("drilling_rig"),
        right(F.col("_rig_no")).alias("rig_no"),
        status.alias("parse_status"),
        parse_notes.alias("parse_notes"),
    ]
    # The parse is evaluated once inside a generator: filters and projections
    # on its fields (e.g. dropping FAILED rows) cannot be pushed below it and
    # re-inline the whole parse expression.
    out = step.select(
        *[F.col(c) for c in src if c not in PARSED_FIELDS],
        F.inline(F.array(F.struct(*fields))),
    )
    return out
