"""Tests for running jobs in externally created Spark sessions."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from askloom.session import JOB_DEFAULTS, apply_job_defaults, get_shared_dir

DEFAULT_SESSION_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from askloom.plans.answering import answer_chat_requests
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print(answer_chat_requests(spark, sys.argv[2]).count())
"""


def test_job_runs_without_checkpoint_dir_or_package_installed_on_workers(
    odd_dir, tmp_path
):
    env = os.environ | {
        "SPARK_CONF_DIR": str(tmp_path),
        "TMPDIR": str(tmp_path),
        "PYTHONPATH": "",
    }
    command = [
        sys.executable,
        "-c",
        DEFAULT_SESSION_SCRIPT,
        str(Path(__file__).parents[1]),
        odd_dir,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert result.stdout.split()[-1:] == ["22"], result.stderr


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf=SimpleNamespace(get=settings.get), sparkContext=context
        )

    assert (
        get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))


def test_job_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    overridden_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    session.conf.set(overridden_key, "2m")
    apply_job_defaults(session)
    assert {key: session.conf.get(key) for key in JOB_DEFAULTS} == JOB_DEFAULTS | {
        overridden_key: "2m"
    }
