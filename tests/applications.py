"""Running library code in a Spark application of its own, which shares only folders with the test's."""

import json
import subprocess
import sys
import tempfile
from pathlib import Path

START = """
import json, sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", {scratch!r}).getOrCreate())
"""


def run_application(code: str) -> object:
    """Run ``code`` in a new application; returns what it assigns to ``result``."""
    root = str(Path(__file__).resolve().parent.parent)
    text = START.format(root=root, scratch=tempfile.mkdtemp(prefix="run-", dir="/tmp")) + code + "\nprint('result:' + json.dumps(result, default=str))\n"
    done = subprocess.run([sys.executable, "-c", text], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.split("result:")[-1])
