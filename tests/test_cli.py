"""The command-line entry point lists the jobs and writes a job's result."""

from __future__ import annotations

from marketframe import __main__ as cli


def test_cli_lists_jobs_and_writes_result(spark, data_dir, scratch):
    names = cli.available_jobs()
    assert "momentum_ranking" in names and "stitch_pages" in names
    assert "newest_daily_day" not in names
    out = f"{scratch}/ranking"
    cli.main(["momentum_ranking", f"{data_dir}/sf0.001", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "market_pair_id", "symbol", "score", "bucket"]
    assert written.count() > 0
