"""Spark plan utilities: materialize intermediate results, truncate lineage and run iterations."""
