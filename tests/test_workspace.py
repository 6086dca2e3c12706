from unittest.mock import Mock

import pytest

from quadbyte.workspace import (
    SHARED_FOLDERS_CONF,
    checkpoint_root,
    output_folder,
    qualify_path,
    task_count,
)


def make_session(master, conf_value):
    spark = Mock()
    spark.conf.get.return_value = conf_value
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(make_session(master, None))


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/1"])
def test_checkpoint_root_uses_configured_dir(in_use):
    spark = make_session("yarn", "hdfs:///shared")
    spark.sparkContext.getCheckpointDir.return_value = in_use
    checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_output_folder_is_unique_per_run_unless_specified(spark, tmp_path):
    first, second = (output_folder(spark, None, "job") for _ in range(2))
    assert first != second
    assert first.startswith(checkpoint_root(spark))
    assert output_folder(spark, str(tmp_path), "job") == f"file:{tmp_path}"


@pytest.mark.parametrize(
    ("master", "cores", "tasks"),
    [("yarn", 2, 200), ("yarn", 900, 900), ("local[4]", 4, 4)],
)
def test_task_count_uses_default_parallelism_or_shuffle_partitions(
    master, cores, tasks
):
    spark = make_session(master, "200")
    spark.sparkContext.defaultParallelism = cores
    assert task_count(spark) == tasks


def test_cluster_rejects_local_paths_outside_shared_folders(spark):
    cluster_session = make_session("yarn", None)
    cluster_session._jvm, cluster_session._jsc = spark._jvm, spark._jsc
    cluster_session.conf = {
        "spark.checkpoint.dir": "file:///scratch",
        SHARED_FOLDERS_CONF: "/mnt/a, /mnt/b/",
    }
    for path in ("/scratch/job", "/mnt/a", "/mnt/b/data.bin"):
        assert qualify_path(cluster_session, path) == f"file:{path}"
    for path in ("/tmp/out", "/mnt/another", "file:/mnt/a/../c"):
        with pytest.raises(ValueError, match=SHARED_FOLDERS_CONF):
            qualify_path(cluster_session, path)
