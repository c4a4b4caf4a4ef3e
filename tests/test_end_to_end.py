"""Tests for the end-to-end pipeline, from raw files to evaluated models, and the CLI."""

import logging
from contextlib import suppress
from datetime import date
from functools import partial

import pytest

from stationflow import cli
from stationflow.models.ensembles import Forest, load_model
from stationflow.plans import end_to_end
from stationflow.plans.preparation_sql import training_set_sql
from stationflow.sources.storage import MissingInputError
from tests.builders import write_tables


def test_pipeline_reruns_from_first_stage_with_changed_settings(workspace):
    def run_pipeline(*settings: str, failing_stage: str = "") -> str:
        executed_stages = []

        def run_stage(name: str) -> None:
            executed_stages.append(name)
            if name == failing_stage:
                raise InterruptedError

        stages = map(
            end_to_end.Stage,
            "abc",
            [partial(run_stage, name) for name in "abc"],
            settings,
        )
        with suppress(InterruptedError):
            end_to_end.run_pending_stages(workspace, list(stages))
        return "".join(executed_stages)

    assert [run_pipeline("", "light", "") for _ in range(2)] == ["abc", ""]
    assert run_pipeline("", "full", "") == "bc"
    assert run_pipeline("", "other", "", failing_stage="b") == "b"
    assert run_pipeline("", "full", "") == "bc"


def test_cli_reports_missing_input_table(spark, tmp_path, capsys):
    assert cli.main(["detect_anomalies", str(tmp_path)]) == 1
    assert "satellite_readings" in capsys.readouterr().err
