from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rostermart.errors import LoadError
from rostermart.sources.scratch import get_checkpoint_root, materialize, materialized
from rostermart.sources.tables import Table
from tests.support import configured, make_df, rows_of


@pytest.fixture
def open_table(spark, tmp_path):
    schema = StructType.fromDDL("id bigint, amount decimal(4,2), month int")
    return lambda partition_by=None: Table(
        spark, str(tmp_path / "a table"), schema, partition_by
    )


@pytest.fixture
def ids(spark):
    return lambda *rows: make_df(spark, "id int, month int", rows)


def test_append_matches_columns_by_name_and_casts_to_schema(spark, open_table):
    open_table().append(
        make_df(spark, "other string, amount decimal(9,3), id int", [("x", "1.005", 1)])
    )
    assert rows_of(open_table().read()) == [(1, Decimal("1.01"), None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_append_fails_on_decimal_overflow(spark, open_table, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="amount does not fit"
    ):
        open_table().append(make_df(spark, "amount decimal(9,2)", [("100.00",)]))
    assert open_table().read().isEmpty()


def test_draft_is_not_visible_until_committed(open_table, ids):
    table = open_table()
    draft = table.draft(ids((1, 1)))
    assert (draft.rows.count(), open_table().read().count()) == (1, 0)
    table.append(draft, {"batch": 4})
    assert (open_table().read().count(), open_table().notes) == (1, {"batch": 4})


def test_overwrite_can_read_from_same_table(open_table, ids):
    table = open_table()
    table.append(ids((1, 1)))
    original_df = table.read()
    table.overwrite(original_df.withColumn("id", col("id") + 1))
    assert (rows_of(original_df, "id"), rows_of(open_table().read(), "id")) == (
        [(1,)],
        [(2,)],
    )


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    open_table, ids
):
    table = open_table("month")
    table.append(ids((1, 1), (2, 2)))
    table.append(ids((3, 2), (4, 3)))
    unchanged_files = {file for file in table.read().inputFiles() if "month=1" in file}
    table.replace_partitions(ids((5, 2)), [2, 3])
    assert rows_of(table.read(), "id", "month") == [(1, 1), (5, 2)]
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())
    assert sorted(
        Path(path).name.partition("=")[0] for path in table.unused_loads()
    ) == ["load_id", "month"]
    with pytest.raises(LoadError, match="outside"):
        table.replace_partitions(ids((6, 1)), [2])


@pytest.mark.parametrize(("partition_by", "folders"), [(None, 1), ("month", 2)])
def test_compact_leaves_one_folder_per_partition_and_preserves_rows(
    open_table, ids, partition_by, folders
):
    table = open_table(partition_by)
    table.append(ids((1, 1), (2, 2)), {"batch": 1})
    table.append(ids((3, 2)))
    unchanged_folders = table.folders_of([1])
    table.compact()
    assert (len(table.folders), table.folders_of([1]), table.notes) == (
        folders,
        unchanged_folders,
        {"batch": 1},
    )
    assert rows_of(open_table(partition_by).read(), "id", "month") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_added_columns_are_null_in_existing_rows(spark, open_table, ids):
    table = open_table()
    table.append(ids((1, 1)))
    for _ in range(2):
        table.add_columns(StructType.fromDDL("id bigint, label string"))
    table.append(make_df(spark, "id int, label string", [(2, "new")]))
    assert rows_of(open_table().read()) == [(1, None, 1, None), (2, None, None, "new")]


def test_concurrent_writer_is_rejected(open_table, ids):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(ids((1, 1)))
    with pytest.raises(LoadError, match="another writer"):
        second_writer.append(ids((2, 2)))
    assert rows_of(open_table().read(), "id") == [(1,)]


def test_truncate_deletes_only_files_from_current_run(open_table, ids):
    open_table().append(ids((1, 1)))
    table = open_table()
    (previous_run_folder,) = table.folders
    table.append(ids((2, 2)))
    table.truncate()
    assert open_table().read().isEmpty()
    assert [Path(path).name for path in table.unused_loads()] == [previous_run_folder]


def test_materialize_writes_to_checkpoint_dir(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())
    with materialized(spark.range(3)) as df:
        files = [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
