"""How well the spills read from report pages agree with the same reports' JSON extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.operators.silver import spill_measure
from rockledger.operators.spill_extract import MEASURES, TEXT_FIELDS
from rockledger.sources.ingest import explode_array, single_value

FIELDS = [*TEXT_FIELDS, "location_lsd", *MEASURES]


def extract_name(doc_id: Column) -> Column:
    """The file that holds a report's JSON extract: spills_00_2024_H1.json for SPR-00-2024-H1."""
    return F.concat(F.translate(F.replace(doc_id, F.lit("SPR"), F.lit("spills")), "-", "_"), F.lit(".json"))


def compare_extracts(extracted: DataFrame, cells: DataFrame, words: DataFrame, files: DataFrame) -> DataFrame:
    """For each report and field, the spills that pages and extract can be compared on, and those that agree.

    Records of both sides meet in one aggregation by report and spill number; a number that one side
    repeats, or that is missing or 'N/A', says nothing about the others and is left out. `spill_no` itself compares
    the extract's numbers with those that the pages give too. Texts have to be the same, measures equal as cleaned
    amounts. A report without an extract, or with one that is no JSON array, has no rows; any
    other report has a row for every field.

    Returns doc_id, field, compared, agreeing.
    """
    reports = cells.select("doc_id").union(words.select("doc_id")).distinct().withColumn("file_name", extract_name(F.col("doc_id")))
    readable = files.join(reports, "file_name").filter(single_value(F.col("body")).startswith("["))
    elements, _ = explode_array(readable)
    listed = elements.join(reports, "file_name").select("doc_id", F.from_json("element", "map<string,string>").alias("record"))

    def side(rows: DataFrame, number: Column, value: dict[str, Column], name: str) -> DataFrame:
        amounts = [spill_measure(value[f].cast("string")).alias(f) for f in MEASURES]
        texts = [value[f].alias(f) for f in FIELDS[1:] if f not in MEASURES]
        return rows.select("doc_id", number.alias("spill_no"), F.lit(name).alias("side"), F.struct(*texts, *amounts).alias("held"))

    in_file = {f: F.try_element_at("record", F.lit(f)) for f in FIELDS}
    filled = {f: c if f in MEASURES else F.coalesce(c, F.lit("N/A")) for f, c in in_file.items()}
    both = side(extracted, F.col("spill_no"), {f: F.col(f) for f in FIELDS}, "pages").unionByName(
        side(listed, in_file["spill_no"], filled, "file")
    )

    def of(name: str) -> list[Column]:
        here = F.col("side") == name
        return [F.count_if(here).alias(f"n_{name}"), F.max(F.when(here, F.col("held"))).alias(name)]

    numbers = (
        both.filter("spill_no <> 'N/A' AND spill_no <> ''")
        .groupBy("doc_id", "spill_no")
        .agg(*of("pages"), *of("file"))
        .filter("n_file = 1 AND n_pages <= 1")
    )
    found = F.col("n_pages") == 1

    def result(field: str, compared: Column, agrees: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), compared.cast("long").alias("compared"), agrees.cast("long").alias("agreeing"))

    results = [result(f, found, found & F.col(f"pages.{f}").eqNullSafe(F.col(f"file.{f}"))) for f in FIELDS[1:]]
    none = [result(f, F.lit(0), F.lit(0)) for f in FIELDS]
    counted = numbers.join(readable.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.inline(F.array(result("spill_no", F.lit(1), found), *results))
    )
    every = readable.select("doc_id", F.inline(F.array(*none)))
    return reduce(DataFrame.unionByName, [counted, every]).groupBy("doc_id", "field").agg(
        F.sum("compared").alias("compared"), F.sum("agreeing").alias("agreeing")
    )
