from types import SimpleNamespace

import pytest

from rosterflow.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def unsized(spark):
    """Yield the session with its shuffle partition count unset, then restore the setting."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    yield spark
    spark.conf.unset(INITIAL_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def test_shuffle_partitions_respect_session_config(unsized):
    unsized.conf.set(SHUFFLE_PARTITIONS_KEY, "3")
    assert get_shuffle_partitions(unsized) == 3
    unsized.conf.set(INITIAL_PARTITIONS_KEY, "5000")
    assert get_shuffle_partitions(unsized) == 5000


@pytest.mark.parametrize(
    ("master", "cores", "expected"),
    [("local[4]", 4, 4), ("yarn", 2, 200), ("yarn", 4000, 4000)],
)
def test_default_shuffle_partitions_depend_on_master_and_cores(
    unsized, master, cores, expected
):
    context = SimpleNamespace(master=master, defaultParallelism=cores)
    assert (
        get_shuffle_partitions(SimpleNamespace(conf=unsized.conf, sparkContext=context))
        == expected
    )
