"""Work folders of sessions that name none."""

import os
import subprocess
import sys

SCRIPT = """
from thematic.execution import session, stored, work_dir
spark = session(master="local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert work_dir(spark) == work_dir(spark)
assert stored(spark.range(5), "numbers").count() == 5
assert spark.range(3).checkpoint().count() == 3
"""


def test_a_local_session_without_a_checkpoint_folder_gets_one(scratch):
    # An empty configuration folder keeps the machine's own defaults out.
    run = subprocess.run([sys.executable, "-c", SCRIPT], env=os.environ | {"SPARK_CONF_DIR": scratch},
                         capture_output=True, text=True, timeout=120)
    assert run.returncode == 0, run.stderr[-2000:]
