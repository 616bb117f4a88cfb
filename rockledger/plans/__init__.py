"""Composed jobs: the warehouse build and one entry point per query."""
