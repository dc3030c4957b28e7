from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col, isnull

from rosterflow import storage
from rosterflow.sources.batches import BatchTable, KeyedTable
from tests.support.data import assert_rows_equal, make_df

SCHEMA = "key string, version int, value string"


def batch(spark, *values):
    return make_df(spark, records(*values), SCHEMA)


def records(*values):
    return [dict(zip(("key", "version", "value"), row)) for row in values]


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = storage.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_save_never_overwrites(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        storage.save(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_batch_write_is_idempotent_per_label(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().isEmpty()
    assert table.write(batch(spark, ("a", 1, "x")), "run-1")
    assert not table.write(batch(spark, ("a", 1, "again")), "run-1")
    assert table.write(batch(spark, ("a", 1, "x")), "run-11")
    assert_rows_equal(table.read(), records(("a", 1, "x"), ("a", 1, "x")))
    assert_rows_equal(table.read_batch("run-1"), records(("a", 1, "x")))


def test_failed_batch_leaves_no_rows_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(SparkRuntimeException):
        table.write(
            spark.range(0, 8, 1, 4).filter(isnull(assert_true(col("id") < 7))), "first"
        )
    assert table.read().isEmpty()
    assert table.write(spark.range(8), "first")
    assert table.read().count() == 8


def test_read_returns_highest_version_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.write(batch(spark, ("a", 2, None), ("b", None, "loaded")))
    table.write(batch(spark, ("a", 1, "stale"), ("b", -1, "new")))
    assert_rows_equal(table.read(), records(("a", 2, None), ("b", -1, "new")))


def test_snapshots_preserve_current_and_historical_reads(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], compact_after=2
    )
    for version in range(4):
        table.write(
            batch(spark, ("a", version, "x"), (f"k{version}", 0, "y")),
            f"batch-{version}",
        )

    assert_rows_equal(
        table.read(), records(("a", 3, "x"), *((f"k{n}", 0, "y") for n in range(4)))
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    lookup_keys_df = batch(spark, ("a",), ("a",), ("k2",))
    assert_rows_equal(
        table.look_up(lookup_keys_df, ["value"], before="batch-2"),
        records(("a", 1, "x")),
    )
    assert not table.write(batch(spark, ("a", 9, "again")), "batch-0")


def test_compaction_limits_write_amplification(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], compact_after=1
    )
    for version in range(15):
        table.write(
            batch(spark, ("a", version, "x"), (f"k{version}", 0, "y")),
            f"batch-{version}",
        )

    def get_expected_state(last_version):
        return records(
            ("a", last_version, "x"),
            *((f"k{n}", 0, "y") for n in range(last_version + 1)),
        )

    assert_rows_equal(table.read(), get_expected_state(14))
    assert_rows_equal(table.read(before="batch-11"), get_expected_state(10))
    all_versions_df = BatchTable(spark, str(tmp_path), SCHEMA).read()
    assert all_versions_df.filter("key = 'k0'").count() == 4

    obsolete_folders = table.compact()
    assert len(obsolete_folders) == len(list(tmp_path.iterdir())) - 1
    assert_rows_equal(table.read(), get_expected_state(14))


def test_read_raises_on_missing_batch(spark, tmp_path):
    batch(spark, ("a", 1, "x")).write.parquet(str(tmp_path / "0000000001-second"))
    with pytest.raises(FileNotFoundError, match="batch 0"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"]).read()
