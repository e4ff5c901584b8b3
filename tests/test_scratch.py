from types import SimpleNamespace

import pytest

from orderflow.sources.scratch import scratch_folder, write_table


def make_cluster_session_stub(conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal stub of a cluster SparkSession for resolving the scratch directory."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (scratch_folder(session, "step") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/orderflow/step-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session_stub({}), "step")


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "kept.txt").read_text() == "kept"
