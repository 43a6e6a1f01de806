"""The shared work folder when spark.checkpoint.dir is not set."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
from pyspark.sql import SparkSession
from dockwise.session import workspace
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = workspace(spark)
assert workspace(spark) == first
assert spark.range(5).checkpoint().count() == 5
print(first)
"""


def test_workspace_falls_back_to_the_session_checkpoint_folder():
    # A fresh process without spark-defaults, so the setting is really missing.
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="no-spark-defaults-"))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = root + os.pathsep + env.get("PYTHONPATH", "")
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "dockwise-" in done.stdout
