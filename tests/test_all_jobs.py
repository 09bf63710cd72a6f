"""Tests that apply to every job, and tests for the CLI."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from askloom.cli import discover_jobs, main

# Expected row counts for jobs that produce output even when their input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "index_status": 1,
    "run_files_to_evaluation": 1,
    "run_sheets_to_release": 1,
    "judge_threshold_sweep": 20,
    "propose_instructions": 3,
    "optimize_program": 10,
    "optimize_with_hosted_models": 6,
}


@pytest.mark.parametrize("name", discover_jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        discover_jobs()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_runs_job_in_given_workspace(spark, odd_dir, tmp_path):
    options = [
        "--workspace",
        f"{tmp_path}/work",
        "--schema",
        "from_cli",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["save_eval_set", odd_dir, *options], spark)
    assert (
        pq.read_table(tmp_path / "out").num_rows
        == spark.table("from_cli.eval_set").count()
        == 7
    )


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_docs_list_every_job():
    docs_text = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(discover_jobs())
