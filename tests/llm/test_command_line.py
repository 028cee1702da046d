"""Tests for running a query by name from the command line."""

from gamegraph.llm.__main__ import parse_arguments, run_query
from tests.llm.support import collect_by_id, documents


def test_writes_query_result_to_parquet(spark, folder_with, tmp_path):
    data_dir = folder_with(documents=documents(spark, ["a b"]))
    out_dir = str(tmp_path / "result")
    argv = ["token_counts", "--dataPath", data_dir, "--resultPath", out_dir]
    run_query(spark, parse_arguments(argv))
    assert collect_by_id(spark.read.parquet(out_dir), "n_tokens") == [2]
