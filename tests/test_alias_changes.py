"""A changed alias list reaches a stored warehouse, and an earlier one comes back, on tables made up for the test."""

from pyspark.sql import functions as F

from rockledger.operators.star import stable_id
from rockledger.plans.refresh import WarehouseRefresh
from rockledger.plans.warehouse import reporting_context
from rockledger.session import new_work_dir

MEASURES = ["oil_vol_bbl", "sw_vol_bbl", "other_vol_bbl", "recovered_vol_bbl", "total_area_m2", "off_lease_area_m2"]


def test_alias_lists_move_spills_and_move_them_back(spark):
    job = WarehouseRefresh(spark, new_work_dir(spark, "alias-inputs"), new_work_dir(spark, "alias-tables"), reporting_context())

    def store(table, rows, schema, *more):
        company = stable_id("company", F.col("company_name")).alias("company_id")
        frame = spark.createDataFrame(rows, schema)
        frame.select("*", *([company] if "fact" in table else []), *more).write.parquet(job.path(table))

    seen = [("Big Oil", 1), ("Far Oil", 1), ("Big", 2), ("Far", 2), ("Lone", 2)]
    store("gold/dim_company", seen, "company_name string, seen_in int", F.lit(None).cast("date").alias("first_seen_date"))
    approvals = [("Big Oil", "1", "w1"), ("Far Oil", "2", "w2")]
    store("gold/fact_well_approvals", approvals, "company_name string, licence_id string, uwi string", F.current_date().alias("licence_issued"))
    spills = [("Big", "s1"), ("Big", "s2"), ("Big Oil", "s2"), ("Far", "s3"), ("Lone", "s4")]
    store("gold/fact_spill_incidents", spills, "company_name string, spill_no string", *[F.lit(1).cast("decimal(10,2)").alias(m) for m in MEASURES])

    def change(*aliases):
        listed = spark.createDataFrame(aliases, "alias string, legal_name string")
        return {tuple(r) for r in job.compare_aliases(listed).collect()}

    def names():
        return {r.company_name: r.display_name for r in job.current("gold/dim_company").collect()}

    assert change(("Big", "Big Oil"), ("Far", "Not Seen")) == {("Big Oil", 1, 2)}
    assert names() == {"Big Oil": "Big Oil", "Far Oil": "Far Oil", "Big": "Big Oil", "Far": "Not Seen", "Lone": "Lone"}
    assert change(("Far", "Not Seen"), ("Big", "Big Oil")) == set()
    assert job.stored("gold/alias_changes").count() == 2
    assert change(("Far", "Far Oil")) == {("Big Oil", 2, 1), ("Far Oil", 0, 1)}
    # An approving company that takes another name is listed under both.
    assert change(("Far", "Far Oil"), ("Far Oil", "New Oil")) == {("Far Oil", 1, 0), ("New Oil", 0, 1)}
    assert change() == {("New Oil", 1, 0)}
    assert names()["Big"] == "Big"
