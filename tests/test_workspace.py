import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from edgewise.plans.sizing import session_settings
from edgewise.plans.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_totals,
    scratch_scope,
    get_shared_folder,
)
from edgewise.sources.files import OwnedFolder

APPLICATION_WITHOUT_CLEANER = """
import sys
from pyspark.sql import SparkSession
from edgewise.plans.workspace import checkpoint, materialize

settings = {"spark.checkpoint.dir": sys.argv[1], "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
callers_own = spark.range(3).checkpoint()
assert checkpoint(materialize(spark.range(5))).count() == 5
spark.stop()
jvm = spark.sparkContext._gateway.proc
jvm.stdin.close()
jvm.wait()
"""


def mock_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            df, totals = materialize_with_totals(spark.range(5), top=F.max("id"))
    assert totals == {"rows": 5, "top": 4}
    assert all(str(tmp_path) in path for path in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    cluster_session, _ = mock_session_without_checkpoint_dir(master)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_local_session_defaults_to_spark_temp_dir(spark):
    local_session, checkpoint_dirs = mock_session_without_checkpoint_dir("local[2]")
    assert [
        get_shared_folder(local_session)
    ] == checkpoint_dirs and SparkFiles.getRootDirectory() in checkpoint_dirs[0]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(4))
        assert scoped_df.count() == 4
    assert outer_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()


def test_only_caller_checkpoints_remain_after_application_exit(tmp_path):
    command = [sys.executable, "-c", APPLICATION_WITHOUT_CLEANER, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert len(list(tmp_path.rglob("rdd-*"))) == 1 and not list(
        tmp_path.glob("edgewise-*")
    )


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_settings_are_restored_after_a_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError):
        with session_settings(
            spark,
            {"spark.sql.shuffle.partitions": 77, "spark.sql.adaptive.enabled": False},
        ):
            raise KeyError
    assert spark.conf.getAll == original_conf
