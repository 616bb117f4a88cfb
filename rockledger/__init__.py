"""rockledger: a Spark warehouse for petroleum-regulator reporting data.

It turns decoded approval reports, spill reports and a well registry into
deduplicated raw tables, parsed and validated records and a star schema, and
computes compliance checks, quarantine sets, quality scores and per-company
KPIs from them. Every operator is a DataFrame-to-DataFrame function, so the
whole chain is one Catalyst plan per job.
"""

__version__ = "0.1.0"
