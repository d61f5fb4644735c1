from pathlib import Path
from types import SimpleNamespace

import pytest

from latewing.operators.precedence import DeduplicationRule
from latewing.sources.clusters import cluster_id
from latewing.sources.storage import (
    IterationState,
    RecordLog,
    SharedPath,
    get_checkpoint_folder,
    materialize,
    scratch_scope,
)
from latewing.sources.stored import (
    KeyedTable,
    StoredTable,
    YearPartitionedTable,
    read_stored_table,
    write_table,
)
from latewing.sources.tables import create_local_df
from tests.support import failing_commit


def make_yearly_df(spark, *rows):
    return create_local_df(spark, rows, "year int, value string")


def test_overwrite_is_atomic_and_retains_old_files(spark, tmp_path):
    first_df = write_table(
        make_yearly_df(spark, (1, "first")), str(tmp_path), partition_by=["year"]
    )
    with failing_commit(after=0), pytest.raises(OSError):
        write_table(make_yearly_df(spark, (2, "stopped")), str(tmp_path))
    assert read_stored_table(spark, str(tmp_path)).collect() == [(1, "first")]
    write_table(make_yearly_df(spark, (3, "third")), str(tmp_path))
    assert read_stored_table(spark, str(tmp_path)).collect() == [(3, "third")]
    assert first_df.collect() == [(1, "first")]
    assert len(StoredTable(spark, str(tmp_path)).superseded_folders()) == 2


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 1, 1, 2):
        StoredTable(spark, str(tmp_path)).append(
            make_yearly_df(spark, (batch_id, "x")), batch_id, ["value"]
        )
    assert sorted(read_stored_table(spark, str(tmp_path)).collect()) == [
        (0, "x"),
        (1, "x"),
        (2, "x"),
    ]


def test_repeated_upserts_keep_log_reads_and_file_count_bounded(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), DeduplicationRule(["year"], ["value"]), cluster_id("year")
    )
    table.upsert(make_yearly_df(spark, *((year, "") for year in range(100))))
    base_files = set(table.read().inputFiles())
    read_counts = []
    original_read = RecordLog._read

    def counting_read(log, version):
        read_counts[-1] += 1
        return original_read(log, version)

    monkeypatch.setattr(RecordLog, "_read", counting_read)
    for batch_id in range(20):
        read_counts.append(0)
        table.upsert(
            make_yearly_df(spark, (batch_id % 3, f"batch {batch_id:02d}"), (99, ""))
        )
    assert read_counts[19] == read_counts[4] and max(read_counts) <= read_counts[4] + 1
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) < 8
    )
    assert len(table.superseded_folders()) == 9
    expected = dict.fromkeys(range(100), "") | {
        0: "batch 18",
        1: "batch 19",
        2: "batch 17",
    }
    assert sorted(read_stored_table(spark, str(tmp_path)).collect()) == list(
        expected.items()
    )


@pytest.mark.parametrize("n_base", [3, 100])
def test_overlay_merges_changes_regardless_of_base_size(spark, n_base):
    base_df = spark.range(n_base).selectExpr("id", "5 AS version", "id AS origin")
    changes_df = spark.createDataFrame(
        [(0, 4, None), (1, 6, None), (1, 7, None), (-1, 1, None)],
        base_df.schema.toNullable(),
    )
    merged_df = DeduplicationRule(["id"], ["version"], ["origin"]).overlay(
        base_df, n_base, changes_df, 4
    )
    unchanged_rows = [(n, 5, n) for n in range(2, n_base)]
    assert sorted(merged_df.collect()) == [
        (-1, 1, None),
        (0, 5, 0),
        (1, 7, 1),
        *unchanged_rows,
    ]


def test_lookup_prunes_row_groups_of_other_clusters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("latewing.sources.stored.ROW_GROUP_BYTES", 4 << 10)
    table = KeyedTable(
        spark, str(tmp_path), DeduplicationRule(["id"], ["group"]), cluster_id("group")
    )
    df = spark.range(100_000).selectExpr("id", "id DIV 50 AS group")
    table.upsert(df)
    pruned_df = table.read_near(df.filter("group < 20"))
    assert len(pruned_df.collect()) == 1_000
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


def test_iteration_state_keeps_only_latest_table(spark):
    state = IterationState()
    first_df = state.materialize(spark.range(3))
    first_file = SharedPath(spark, first_df.inputFiles()[0])
    assert (
        state.materialize(first_df.filter("id > 0")).count() == 2
        and not first_file.exists()
    )


def test_year_partitions_are_overwritten_and_cleared_independently(spark, tmp_path):
    table = YearPartitionedTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace_years(make_yearly_df(spark, (-1, "a"), (2, "b"), (3, "c")))
    table.replace_years(make_yearly_df(spark, (2, "new"), (4, "d")), years=[2, 3, 4])
    assert sorted(YearPartitionedTable(spark, str(tmp_path)).read().collect()) == [
        (-1, "a"),
        (2, "new"),
        (4, "d"),
    ]
    assert table.read_years([4, 5]).collect() == [(4, "d")]
    assert table.read_years([5]).isEmpty()
    with pytest.raises(ValueError, match=r"\[7\]"):
        table.replace_years(make_yearly_df(spark, (7, "stray")), years=[2])


def test_writer_deletes_only_its_own_superseded_folders(spark, tmp_path):
    YearPartitionedTable(spark, str(tmp_path)).replace_years(
        make_yearly_df(spark, (1, "earlier run"))
    )
    table = YearPartitionedTable(spark, str(tmp_path))
    for value in ("first", "second", "third", "fourth"):
        table.replace_years(make_yearly_df(spark, (1, value)))
    on_disk_df = spark.read.parquet(*map(str, tmp_path.glob("rows-*/part=1")))
    assert {row.value for row in on_disk_df.collect()} == {
        "earlier run",
        "third",
        "fourth",
    }


def test_record_log_ignores_uncommitted_records_and_never_overwrites(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path))
    assert log.latest() is None
    (tmp_path / "00000002.json.abc.draft").write_text("{")
    for i in range(10):
        log.append({"é": i})
        assert log.latest() == {"é": i}
    with pytest.raises(FileExistsError):
        SharedPath(spark, str(tmp_path / "00000001.json")).create_text("{}")


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = SharedPath(spark, materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
