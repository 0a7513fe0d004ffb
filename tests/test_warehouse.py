"""Tests for atomic publishing and for intermediate results in the shared checkpoint directory."""

import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import NOON, create_df
from tests.support import assert_tables_equal, to_sorted_rows
from workgauge.errors import InvalidInput, NotFound, PublishConflict
from workgauge.session import run_concurrently
from workgauge.sources import files, scratch
from workgauge.sources.warehouse import REMOVED, Warehouse


def publish(warehouse, **tables):
    draft = warehouse.draft()
    draft.write_all(tables)
    return draft.publish()


def make_failing_df(spark):
    return spark.range(4).select(
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )


def test_publish_is_atomic_and_releases_are_immutable(spark, warehouse):
    with pytest.raises(NotFound, match="a has not been published"):
        warehouse.read("a")
    first_release = publish(
        warehouse, a=spark.range(1), b=spark.range(1), c=spark.range(1)
    )
    draft = warehouse.draft()
    draft.write_all({"a": spark.range(2), "b": spark.range(0)})
    assert warehouse.read("a").count() == 1
    draft.publish()
    assert {name: df.count() for name, df in warehouse.current().items()} == {
        "a": 2,
        "b": 0,
        "c": 1,
    }
    assert first_release["a"].count() == 1


def test_failed_run_publishes_nothing_and_skips_completed_writes_on_resume(
    spark, warehouse
):
    publish(warehouse, b=spark.range(1))
    draft = warehouse.draft("nightly")
    draft.write("a", spark.range(5))
    with pytest.raises(PySparkException, match="lost"):
        draft.write("b", make_failing_df(spark))
    assert {name: df.count() for name, df in warehouse.current().items()} == {"b": 1}

    resumed_draft = warehouse.draft("nightly")
    resumed_draft.write("a", make_failing_df(spark))
    resumed_draft.write("b", spark.range(7))
    assert {name: df.count() for name, df in resumed_draft.publish().items()} == {
        "a": 5,
        "b": 7,
    }


def test_stale_write_to_same_table_raises_publish_conflict(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.write("a", spark.range(1))
    publish(warehouse, a=spark.range(2))
    with pytest.raises(PublishConflict):
        stale_draft.publish()
    assert warehouse.read("a").count() == 2


def test_concurrent_publishes_of_different_tables_succeed(spark, warehouse):
    drafts = {name: warehouse.draft() for name in "abcd"}
    for name, draft in drafts.items():
        draft.write(name, spark.range(1))
    run_concurrently(spark, {name: draft.publish for name, draft in drafts.items()})
    assert (set(warehouse.current()), warehouse.current().number) == (set(drafts), 4)


def test_merge_upserts_and_deletes_by_key_across_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("workgauge.sources.warehouse.MAX_PATCHES", 4)
    rng, expected = random.Random(8), {}
    for step in range(7):
        changes = {
            key: [step * 10 + offset for offset in range(rng.randrange(3))]
            for key in rng.sample(range(8), 4)
        }
        rows = [
            (value, key, value is None)
            for key, values in changes.items()
            for value in values or [None]
        ]
        draft = warehouse.draft()
        draft.merge(
            "t",
            create_df(spark, f"value bigint, key bigint, {REMOVED} boolean", rows),
            ["key"],
        )
        draft.publish()
        expected |= changes
        assert to_sorted_rows(warehouse.read("t")) == sorted(
            (value, key) for key, values in expected.items() for value in values
        )
        assert (
            warehouse.current().number,
            len(warehouse.current().tables["t"].patches),
        ) == (step + 1, step % 4)


@pytest.mark.parametrize("most_broadcast", [3, 2])
def test_merge_keys_are_broadcast_only_within_limit(
    spark, warehouse, monkeypatch, capsys, most_broadcast
):
    monkeypatch.setattr("workgauge.sources.sizes.MOST_BROADCAST_KEYS", most_broadcast)
    publish(warehouse, t=spark.range(3))
    merged_df = warehouse.draft().merge("t", spark.range(2, 5), ["id"])
    assert to_sorted_rows(merged_df) == [(key,) for key in range(5)]
    merged_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (most_broadcast == 3)


def test_csv_round_trip_preserves_spaces_quotes_newlines_and_empty_strings(
    spark, warehouse
):
    texts = ["final ", " x", 'a, "b"', "two\nlines", "back\\slash", "é·", "#", "", None]
    df = create_df(
        spark,
        "text string, figure double, at timestamp",
        [(text, 0.0001, NOON) for text in texts],
    )
    draft = warehouse.draft()
    draft.write("t", df, "csv")
    assert_tables_equal(draft.publish()["t"], df)


def test_copied_warehouse_reads_from_new_root(spark, warehouse, tmp_path):
    publish(warehouse, a=spark.range(3))
    warehouse_copy = Warehouse(
        spark, shutil.copytree(warehouse.root, tmp_path / "copy")
    )
    assert warehouse_copy.read("a").count() == 3
    assert all("/copy/" in path for path in warehouse_copy.read("a").inputFiles())


def test_write_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(InvalidInput):
        warehouse.draft().write("../elsewhere", spark.range(1))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY)).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_only_current_process_results(spark, monkeypatch):
    other_process_df = scratch.materialize(spark.range(3))
    monkeypatch.setattr(scratch, "_OWN_FOLDER", "workgauge-another-process")
    with scratch.removing_own_results(spark):
        current_process_files = scratch.materialize(spark.range(3)).inputFiles()
    assert not any(files.exists(spark, path) for path in current_process_files)
    assert other_process_df.count() == 3


def test_temporary_results_are_deleted_on_context_exit(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_results(spark):
        temp_files = scratch.materialize(spark.range(3)).inputFiles()
    assert (
        not any(files.exists(spark, path) for path in temp_files)
        and retained_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidInput, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(fake_spark)
