"""The command line finds every query and writes a result."""

from __future__ import annotations

from tests.comparison import scale_dir
from runlens.__main__ import main


def test_query_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "daily")
    main(["query", "daily_event_counts", "--snapshot", scale_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
