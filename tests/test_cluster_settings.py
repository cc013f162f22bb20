"""Test that cluster runs never fall back to a local scratch directory or database."""

from types import SimpleNamespace

import pytest

from cardtape.sources.database import Database
from cardtape.sources.scratch import new_scratch_path


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=SimpleNamespace(get=settings.get, getAll=settings),
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_shared_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_path(spark, "rows").startswith("hdfs:///shared/cardtape-rows-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_and_jdbc_url(master):
    spark = make_fake_session(master, {})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "rows")
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_settings(spark)
