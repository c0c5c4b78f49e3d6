import os
import subprocess
import sys
from pathlib import Path

import weighbridge

# Only the driver adds the package to sys.path. Workers start in another directory with just the environment's path.
APPLICATION_SCRIPT = """
import importlib.util, inspect, sys

package_folder, data = sys.argv[1:]
sys.path.insert(0, package_folder)
import corpus_pipeline
from weighbridge.llm import jobs
from weighbridge.llm.families import links_of_strays
from weighbridge.session import build_session

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.driver.memory": "2g"})
assert spark.sparkContext.parallelize([0]).map(lambda _: importlib.util.find_spec("weighbridge") is None).first()
own = [job for name, job in inspect.getmembers(jobs, inspect.isfunction) if job.__module__ == jobs.__name__]
for job in [*(job for job in own if not job.__name__.startswith("_")), corpus_pipeline.run]:
    assert job(spark, data).collect(), job.__name__
strays = spark.range(2).selectExpr("0 family", "id a", "id b", "9 size", "false settled", "array(id) differences")
assert links_of_strays(strays, 80, 8).collect()
"""


def test_all_jobs_run_without_package_installed_on_workers(data_root, tmp_path):
    args = [Path(weighbridge.__file__).parents[1], data_root / "sf0.001"]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", APPLICATION_SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]
