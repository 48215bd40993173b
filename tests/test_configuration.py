"""Tables and views from a configuration, and a table that is full at any time."""

from __future__ import annotations

import copy
import dataclasses
import json
import threading
import uuid

import pytest

from runlens import __main__ as command_line
from runlens.configuration import read_configuration
from runlens.jobs.configured import FAILURE_COST, REFRESH_FROM_CONFIGURATION_SQL, refresh_configured, refresh_from_configuration
from runlens.specs import TASK_INSTANCES_TABLE
from tests.comparison import assert_same_rows, duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_failure_cost_equals_expected_rows(spark, scale):
    assert_same_rows(refresh_from_configuration(spark, scale_dir(scale)), duck(scale_dir(scale)), REFRESH_FROM_CONFIGURATION_SQL)
    months = spark.sql("SHOW PARTITIONS orchestration.orchestration_task_fails").count()
    assert months == spark.table("orchestration.orchestration_task_fails").select("part_month").distinct().count()


def test_configured_spec_equals_the_declared_one(spark):
    made = read_configuration(spark, FAILURE_COST).tables[0]
    assert dataclasses.replace(made, split_by="start_date") == TASK_INSTANCES_TABLE


def test_another_metric_and_a_changed_table_need_no_code(spark, sf001, tmp_path):
    settings = copy.deepcopy(FAILURE_COST) | {"database": f"configured_{uuid.uuid4().hex[:8]}"}
    settings["views"]["costliest"] = "SELECT max_by(task_id, lost_s) AS task_id FROM {task_failure_cost}"
    refresh_configured(spark, sf001, settings)
    assert spark.table(f"{settings['database']}.costliest").count() == 1
    settings["tables"][1]["columns"]["fail_run_id"] = "run_id"
    settings["tables"][1]["source_columns"]["run_id"] = "string"
    (tmp_path / "tables.json").write_text(json.dumps(settings))
    command_line.main(["refresh", "--snapshot", sf001, "--configuration", str(tmp_path / "tables.json")])
    assert "fail_run_id" in spark.table(f"{settings['database']}.orchestration_task_fails").columns


def test_mistakes_are_told_before_any_load(spark):
    for change, message in (({"sort_by": "nothing"}, "no column nothing"), ({"sort": "x"}, "unknown settings sort")):
        settings = {"tables": [FAILURE_COST["tables"][1] | change]}
        with pytest.raises(ValueError, match=message):
            read_configuration(spark, settings)
