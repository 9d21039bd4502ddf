"""Running as on a cluster: through spark-submit, with the package in a ZIP file."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyspark

import platterlake
from tests import made_up

APPLICATION_SCRIPT = """
import sys
from platterlake import cli
from platterlake.session import build_session

print("zone:", build_session().conf.get("spark.sql.session.timeZone"))
sys.exit(cli.main(["merge-folder", "in", "merged", "--files", "1"]))
"""


def test_spark_submit_overrides_defaults_and_uses_shared_checkpoint_dir(tmp_path):
    shutil.make_archive(
        tmp_path / "platterlake",
        "zip",
        Path(platterlake.__file__).parents[1],
        "platterlake",
    )
    made_up.write_files(
        tmp_path,
        {"application.py": APPLICATION_SCRIPT, "in/march.csv": made_up.MARCH_CSV},
    )
    spark_conf = {
        "spark.master": "local[2]",
        "spark.ui.enabled": "false",
        "spark.pyspark.python": sys.executable,
        "spark.checkpoint.dir": tmp_path / "shared",
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    options = [f"--conf={key}={value}" for key, value in spark_conf.items()]
    result = subprocess.run(
        [
            Path(pyspark.__path__[0], "bin", "spark-submit"),
            *options,
            "--py-files=platterlake.zip",
            "application.py",
        ],
        cwd=tmp_path,
        env={**os.environ, "SPARK_HOME": pyspark.__path__[0]},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stdout + result.stderr[-2000:]
    assert "zone: Europe/Paris" in result.stdout
    [merged_file] = (tmp_path / "merged").glob("*.csv")
    assert merged_file.read_text().count("march.csv") == 2
    assert (tmp_path / "shared").is_dir() and not list(
        (tmp_path / "shared").rglob("*.parquet")
    )
