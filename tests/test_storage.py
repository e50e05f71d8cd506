from pathlib import Path
from shutil import copytree
from tempfile import gettempdir
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from storepulse.storage import tables
from storepulse.storage.appends import append_new, publish_batch
from storepulse.storage.scratch import materialize, scratch_folder, scratch_scope
from storepulse.storage.tables import TableStore
from tests.support import inject_task_failures, frame, collect_sorted_rows


def counts(spark, *rows):
    return frame(spark, "day int, total bigint", rows)


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("total").alias("total"))


def add(store, rows, **progress):
    with store.step(**progress):
        store.merge("totals", rows, F.col("day"), add_up)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("totals") is None
    add(store, counts(spark, (-1, 10), (2, 20)))
    unaffected_files = store.read("totals", ["-1"]).inputFiles()
    add(store, counts(spark, (2, 1), (3, 30)), batch=7)

    reopened_store = TableStore(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_store.read("totals")) == [
        (-1, 10),
        (2, 21),
        (3, 30),
    ]
    assert reopened_store.read("totals", ["-1"]).inputFiles() == unaffected_files
    assert reopened_store.progress == {"batch": 7}


def test_accumulate_compacts_parts_and_preserves_totals(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_LEVEL", 2)
    store = TableStore(spark, str(tmp_path))
    for exponent in range(6):
        with store.step():
            store.accumulate("totals", counts(spark, (1, 10**exponent)), add_up)
    assert collect_sorted_rows(store.read("totals")) == [(1, 1_111), (1, 110_000)]


def test_failed_step_rolls_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    add(store, counts(spark, (1, 10)), batch=1)
    with pytest.raises(InterruptedError), store.step(batch=2):
        store.replace("totals", counts(spark, (5, 5)))
        raise InterruptedError
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (collect_sorted_rows(reader.read("totals")), reader.progress) == (
            [(1, 10)],
            {"batch": 1},
        )


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    add(first_writer, counts(spark, (1, 10)))
    with pytest.raises(OSError):
        add(second_writer, counts(spark, (1, 99)))
    assert collect_sorted_rows(TableStore(spark, str(tmp_path)).read("totals")) == [
        (1, 10)
    ]


def test_run_deletes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_KEPT", 1)
    add(TableStore(spark, str(tmp_path)), counts(spark, (1, 1)))
    (previous_run_dir,) = (tmp_path / "totals").iterdir()
    store = TableStore(spark, str(tmp_path))
    for _ in range(3):
        add(store, counts(spark, (1, 1)))
    assert collect_sorted_rows(store.read("totals")) == [(1, 4)]
    assert previous_run_dir.exists() and len([*(tmp_path / "totals").iterdir()]) == 2


def test_store_is_intact_without_unused_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_KEPT", 2)
    root = tmp_path / "store"
    for rows in [(1, 1), (2, 20)], [(1, 1)], [(1, 1)], [(1, 1)]:
        add(TableStore(spark, str(root)), counts(spark, *rows))
    (root / "totals" / "notes").mkdir()
    unused_paths = TableStore(spark, str(root)).unused_paths()

    def ignore_unused(directory, names):
        return [name for name in names if f"{directory}/{name}" in unused_paths]

    pruned_root = copytree(root, tmp_path / "lean", ignore=ignore_unused)
    pruned_store = TableStore(spark, str(pruned_root))
    assert (
        collect_sorted_rows(pruned_store.read("totals")),
        pruned_store.unused_paths(),
    ) == ([(1, 4), (2, 20)], [])
    all_versions_df = spark.read.parquet(
        f"{pruned_root}/totals", recursiveFileLookup=True
    )
    assert collect_sorted_rows(all_versions_df) == [(1, 3), (1, 4), (2, 20)]
    assert (pruned_root / "totals" / "notes").exists()


def test_unused_paths_lists_directories_from_failed_step(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no committed tables"):
        store.unused_paths()
    with store.step():
        store.replace("totals", counts(spark, (1, 10), (2, 20)), split_by="day")
    with pytest.raises(InterruptedError), store.step():
        store.replace("lost", counts(spark, (5, 5)))
        raise InterruptedError
    assert (
        store.unused_paths()
        == [str(path) for path in (tmp_path / "lost").iterdir()]
        != []
    )


def test_append_new_completes_partial_load(spark, tmp_path):
    rows = [(1, 10), (1, 11), (2, 20)]
    append_new(counts(spark, rows[0]), str(tmp_path), ["total"], "day")
    assert (
        collect_sorted_rows(
            append_new(counts(spark, *rows), str(tmp_path), ["total"], "day")
        )
        == rows
    )


def test_republishing_batch_adds_only_missing_partitions(spark, tmp_path):
    publish_batch(counts(spark, (1, 10)), str(tmp_path), 0, split_by="day")
    publish_batch(counts(spark, (1, 10), (2, 20)), str(tmp_path), 0, split_by="day")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "day", "total") == [
        (1, 10),
        (2, 20),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["day=1", "day=2"]


def test_retried_tasks_publish_and_count_rows_exactly_once(spark, tmp_path):
    flaky_df = inject_task_failures(
        spark.range(50_000, numPartitions=2), tmp_path / "failures"
    )
    row_count, _ = publish_batch(flaky_df, f"{tmp_path}/out", 0)
    published_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        row_count == published_df.count() == published_df.distinct().count() == 50_000
    )
    assert len([*(tmp_path / "failures").iterdir()]) == 2


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file_uri,) = materialize(
            spark.range(3, numPartitions=1), "numbers"
        ).inputFiles()
        path = Path(file_uri.removeprefix("file:"))
        assert path.exists()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or gettempdir()
    assert path.is_relative_to(shared_dir.removeprefix("file:")) and not path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")
