"""Jobs in a session that names no checkpoint folder, run in a separate process."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tallyhouse.plans import history, storage
folder, warehouse = sys.argv[1], sys.argv[2]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", warehouse).getOrCreate())
assert spark.sparkContext.getCheckpointDir() is None
print(history.table_current_state(spark, folder).count())
print(storage.column_histogram(spark, folder).count())
print(spark.sparkContext.getCheckpointDir())
"""


def test_jobs_set_a_checkpoint_folder_when_none_is_configured(small):
    scratch = tempfile.mkdtemp(prefix="tallyhouse-bare-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # an empty configuration folder, so no default checkpoint folder applies
    conf_dir = os.path.join(scratch, "conf")
    os.makedirs(conf_dir)
    env = dict(
        os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""), SPARK_CONF_DIR=conf_dir
    )
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, small, os.path.join(scratch, "warehouse")],
        capture_output=True, text=True, env=env, timeout=600, cwd=scratch,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    lines = done.stdout.strip().splitlines()
    assert int(lines[0]) > 0 and int(lines[1]) > 0
    assert os.path.join(scratch, "warehouse") in lines[2]
