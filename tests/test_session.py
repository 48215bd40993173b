"""Session settings: given values win over the package's cluster defaults."""

from __future__ import annotations

from runlens.session import CLUSTER_SETTINGS, apply_cluster_settings, shared_scratch


def test_given_settings_are_kept(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_cluster_settings(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == CLUSTER_SETTINGS["spark.sql.adaptive.skewJoin.enabled"]


def test_scratch_folder_comes_from_the_session(spark):
    assert shared_scratch(spark).endswith("checkpoints")
