"""Proposals for the alias list, from names that the registry writes in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rockledger.operators.registry import company_norm


def _names(rows: DataFrame, column: str) -> DataFrame:
    name = company_norm(F.col(column)).alias("name")
    return rows.select(name).filter("name <> ''").distinct()


def suggest_aliases(silver_spills: DataFrame, registry_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Legal names that may stand behind spill companies that nobody knows.

    Every legal name is listed under each of its beginnings that end at a word, so finding the names that begin
    with a company's name is an equality join and no two names are compared. Companies and names are
    reduced to distinct ones first; spills with a company that is an alias or a legal name are left out.

    Returns company, candidates (legal names, sorted), suggestion (the candidate, if there is only one), spills.
    """
    legal = _names(registry_rows, "company").union(_names(aliases, "legal_name")).distinct()
    known = legal.union(_names(aliases, "alias")).withColumnRenamed("name", "company")
    companies = (
        silver_spills.select(company_norm(F.col("company")).alias("company"), "spill_no")
        .filter("company <> ''")
        .groupBy("company")
        .agg(F.countDistinct("spill_no").alias("spills"))
        .join(known, "company", "left_anti")
    )
    words = F.split("name", " ")
    beginnings = legal.filter(F.size(words) > 1).select(
        "name", F.explode(F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda n: F.array_join(F.slice(words, 1, n), " "))).alias("company")
    )
    found = companies.join(beginnings, "company", "left").groupBy("company", "spills").agg(F.sort_array(F.collect_list("name")).alias("candidates"))
    return found.select("company", "candidates", F.when(F.size("candidates") == 1, F.get("candidates", F.lit(0))).alias("suggestion"), "spills")
