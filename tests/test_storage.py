"""Tests for table storage: atomic versioned commits, merges, schema evolution and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from farehouse.plans.drills import (
    SimulatedFailure,
    stop_before_commit,
    summarize_trips_by_file,
)
from farehouse.session import run_concurrently
from farehouse.storage.merge import compact, merge, update
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.table import Table
from farehouse.storage.warehouse import Relation, Warehouse, normalize_layer_name

ITEMS = Relation("marts", "items", partition_by="string(id div 10)")


@pytest.fixture
def items(warehouse):
    return warehouse.table(ITEMS)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr("farehouse.storage.merge.MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr("farehouse.storage.merge.MAX_LISTED_VALUES", 1)


def rows(spark, values, column_ddl="value string"):
    name, data_type = column_ddl.split()
    values_sql = ", ".join(
        f"({key}, CAST('{value}' AS {data_type}))" for key, value in values.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS items(id, {name})")


def read_contents(table):
    records = table.read().collect()
    assert len(records) == len(dict(records))
    return dict(records)


@pytest.mark.parametrize(
    ("given", "name"), [(" marts ", "MARTS"), ("Raw", "RAW"), (None, "TRANSFORM")]
)
def test_normalizes_layer_name(given, name):
    assert normalize_layer_name(given) == name


def test_reading_missing_table_raises(items):
    with pytest.raises(FileNotFoundError, match="items"):
        items.read()


def test_reader_keeps_snapshot_while_catalog_points_to_latest_version(spark, items):
    items.replace(rows(spark, {1: "a"}))
    snapshot_df = items.read()
    items.replace(rows(spark, {2: "b"}))
    assert dict(snapshot_df.collect()) == {1: "a"}
    assert dict(spark.table(items.name).collect()) == {2: "b"}


def test_finds_latest_version_after_each_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for number in range(20):
        assert (table.latest().number, table.exists()) == (number, number > 0)
        table.commit(table.latest().next())


def test_failed_write_leaves_table_unchanged(spark, items):
    items.replace(rows(spark, {1: "a"}))
    with pytest.raises(Exception, match="lost midway"):
        items.replace(
            spark.range(20).selectExpr(
                "id", "if(id < 19, 'b', raise_error('lost midway')) AS value"
            )
        )
    assert read_contents(items) == {1: "a"}


def test_conflicting_commit_is_rejected(spark, items):
    base = items.replace(rows(spark, {1: "a"}))
    items.append(rows(spark, {2: "b"}))
    with pytest.raises(FileExistsError):
        items.commit(base.next(folders=[]))
    assert read_contents(items) == {1: "a", 2: "b"}


def test_append_rejects_schema_mismatch(spark, items):
    items.replace(rows(spark, {1: "a"}))
    with pytest.raises(ValueError, match="columns"):
        items.append(rows(spark, {2: 2}, "value int"))


def test_existing_tables_can_be_registered_under_new_prefix(spark, warehouse, items):
    items.replace(rows(spark, {1: "a"}))
    reopened = Warehouse(spark, warehouse.root, prefix=f"again_{warehouse.prefix}")
    reopened.register()
    assert dict(spark.table(reopened.sql_name(ITEMS)).collect()) == {1: "a"}


def test_scratch_warehouse_leaves_catalog_unchanged(spark):
    before = spark.sql("SHOW DATABASES").collect()
    scratch_warehouse = Warehouse.in_scratch(spark)
    assert dict(scratch_warehouse.store(ITEMS, rows(spark, {1: "a"})).collect()) == {
        1: "a"
    }
    assert spark.sql("SHOW DATABASES").collect() == before
    with pytest.raises(ValueError, match="not in the catalog"):
        scratch_warehouse.create_view(
            Relation("marts", "one", "view"), "SELECT 1 AS id"
        )


def test_merge_upserts_without_deleting_rows(spark, items, either_join):
    merge(items, rows(spark, {1: "a", 2: "b", 11: "c", 21: "d"}), ["id"])
    batch_df = rows(spark, {2: "B", 11: "C", 22: "E", 31: "F"})
    notes = merge(items, batch_df, ["id"], track="value").notes
    assert notes == {
        "inserted": 2,
        "updated": 2,
        "touched": ["B", "C", "E", "F", "b", "c"],
    }
    expected = {1: "a", 2: "B", 11: "C", 21: "d", 22: "E", 31: "F"}
    assert read_contents(items) == expected
    assert merge(items, batch_df, ["id"]).notes["inserted"] == 0
    assert read_contents(items) == expected


def test_versioned_merge_overwrites_only_with_newer_rows(spark, items, either_join):
    def merge_versions(side, versions):
        batch_df = rows(spark, versions, "version int").selectExpr(
            "*", f"'{side}' AS side"
        )
        return merge(items, batch_df, ["id"], newer_by=["version"], track="side").notes

    merge_versions("old", {1: 5, 2: 5, 3: 5, 4: 5, 11: 5, 21: 5})
    batch = {1: 6, 2: 5, 3: 4, 5: 1, 11: 4, 21: 6}
    assert merge_versions("new", batch) == {
        "inserted": 1,
        "updated": 2,
        "touched": ["new", "old"],
    }
    merged = items.latest()
    assert sorted(items.read().filter("side = 'new'").drop("side").collect()) == [
        (1, 6),
        (5, 1),
        (21, 6),
    ]
    assert sorted(items.read().filter("side = 'old'").drop("side").collect()) == [
        (2, 5),
        (3, 5),
        (4, 5),
        (11, 5),
    ]
    assert merge_versions("again", batch) == {
        "inserted": 0,
        "updated": 0,
        "touched": [],
    }
    assert items.latest().folders == merged.folders


def test_update_rewrites_only_affected_partitions(spark, items):
    before = items.replace(rows(spark, {1: "a", 2: "b", 11: "c"}))
    after = update(
        items,
        lambda df: df.filter("value = 'b'"),
        lambda df: df.replace("b", "B"),
        "id",
    )
    assert (read_contents(items), after.notes) == (
        {1: "a", 2: "B", 11: "c"},
        {"touched": ["2"]},
    )
    assert after.only({"1"}).folders == before.only({"1"}).folders


def test_merge_rewrites_only_partitions_with_matching_keys(spark, items):
    before = merge(items, rows(spark, {1: "a", 2: "b", 11: "c", 21: "d"}), ["id"])
    after = merge(items, rows(spark, {2: "B", 22: "E"}), ["id"])
    assert set(before.folders) - set(after.folders) == set(before.only({"0"}).folders)


def test_uncommitted_merge_data_is_invisible_to_readers(spark, items):
    merge(items, rows(spark, {1: "a", 2: "b"}), ["id"])
    with pytest.raises(SimulatedFailure):
        merge(items, rows(spark, {2: "B"}), ["id"], before_commit=stop_before_commit)
    assert items.unused_folders()
    assert read_contents(items) == {1: "a", 2: "b"}
    merge(items, rows(spark, {2: "B"}), ["id"])
    assert read_contents(items) == {1: "a", 2: "B"}


def test_dropped_and_readded_column_is_null_for_existing_rows(spark, items):
    merge(items, rows(spark, {1: "a"}), ["id"])
    merge(items, rows(spark, {11: 1.5}, "fee double"), ["id"])
    assert (items.read().columns, read_contents(items)) == (
        ["id", "fee"],
        {1: None, 11: 1.5},
    )
    merge(items, rows(spark, {21: "c"}), ["id"])
    assert (items.read().columns, read_contents(items)) == (
        ["id", "value"],
        {1: None, 11: None, 21: "c"},
    )


def test_column_type_change_casts_existing_values(spark, items):
    merge(items, rows(spark, {1: 7}, "value int"), ["id"])
    merge(items, rows(spark, {11: "b"}), ["id"])
    assert read_contents(items) == {1: "7", 11: "b"}


def test_compaction_leaves_one_folder_per_partition_and_preserves_rows(spark, items):
    for batch in ({1: "a", 11: "b"}, {2: "c"}, {3: "d"}):
        fragmented = merge(items, rows(spark, batch), ["id"])
    compacted = compact(items)
    assert (fragmented.partitions(), compacted.partitions()) == (
        {"0": 3, "1": 1},
        {"0": 1, "1": 1},
    )
    assert read_contents(items) == {1: "a", 2: "c", 3: "d", 11: "b"}
    assert compact(items) == compacted
    assert items.unused_folders(keep_versions=2) == []
    outdated = {f"{items.path}/{folder}" for folder in fragmented.only({"0"}).folders}
    unused = items.unused_folders(keep_versions=1)
    assert all(folder.startswith(tuple(unused)) for folder in outdated)
    assert not any(
        f"{items.path}/{folder}".startswith(tuple(unused))
        for folder in compacted.folders
    )


def test_compaction_skips_large_files(spark, items):
    initial = items.replace(
        spark.range(5000, numPartitions=1).selectExpr(
            "int(id % 10) AS id", "md5(string(id)) AS value"
        )
    )
    for batch in ({1: "a"}, {2: "b"}):
        items.append(rows(spark, batch))
    compacted = compact(items, small_bytes=20_000)
    assert (compacted.folders[:1], len(compacted.folders), items.read().count()) == (
        initial.folders,
        2,
        5002,
    )


def test_commit_logs_and_publishes_only_changed_folders(spark, items, monkeypatch):
    initial = items.replace(rows(spark, {10 * number: "a" for number in range(8)}))
    items.append(rows(spark, {1: "b"}))
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    latest = items.append(rows(spark, {11: "c"}), replacing={"1"})
    commit_json = Path(
        f"{items.path}/versions/{3:010d}.json".removeprefix("file:")
    ).read_text()
    changes = [
        commit_json,
        *(query for query in statements if not query.startswith("SHOW")),
    ]
    assert not any(
        folder in text for folder in initial.without({"1"}).folders for text in changes
    )
    assert items.latest() == latest
    assert dict(spark.table(items.name).collect()) == read_contents(
        items
    ) and 10 not in read_contents(items)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(create_scratch_folder(spark).removeprefix("file:")).is_relative_to(
        shared_dir.removeprefix("file:")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session)


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_merge_above_broadcast_limit_does_not_shuffle_existing_rows(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(
        Relation("marts", "wide_items", partition_by="string(id div 5000)")
    )
    merge(table, spark.range(15_000).selectExpr("id", "'old' AS value"), ["id"])
    gather_calls, original_gather = [], Table.gather
    monkeypatch.setattr(
        Table,
        "gather",
        lambda *args: gather_calls.append(args) or original_gather(*args),
    )
    monkeypatch.setattr("farehouse.storage.merge.MAX_BROADCAST_KEYS", 64)
    merged = merge(
        table, spark.range(0, 15_000, 3).selectExpr("id", "'new' AS value"), ["id"]
    )
    assert (len(gather_calls), merged.notes["updated"]) == (1, 5000)
    assert sorted(map(tuple, table.read().collect())) == [
        (n, "old" if n % 3 else "new") for n in range(15_000)
    ]


def test_merge_distinguishes_files_in_same_folder(spark, items):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        merge(items, rows(spark, {1: "a", 2: "b", 3: "c", 4: "d"}), ["id"])
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    merge(items, rows(spark, {3: "C"}), ["id"])
    assert sorted(map(tuple, items.read().collect())) == [
        (1, "a"),
        (2, "b"),
        (3, "C"),
        (4, "d"),
    ]


def test_file_summary_reflects_duplicate_trips(spark):
    row_numbers_df = spark.createDataFrame(
        [(n,) for n in (1, 1, 63, 64, -1, None, None)], "source_row_number long"
    )
    fact_df = row_numbers_df.selectExpr(
        "*", "'a' AS source_file", "2d AS total_amount", "7 AS loaded_at"
    )
    assert list(map(tuple, summarize_trips_by_file(fact_df).collect())) == [
        ("a", 7, 5, 14.0, 7)
    ]


def test_hex_keys_are_compressed_on_disk(spark, items):
    items.replace(spark.range(20_000).selectExpr("1 AS id", "md5(string(id)) AS value"))
    assert (
        sum(
            file.stat().st_size
            for file in Path(items.path.removeprefix("file:")).rglob("*.parquet")
        )
        < 22 * 20_000
    )


def test_reading_many_folders_uses_bounded_task_count(spark, widest_stage):
    cores = spark.sparkContext.defaultParallelism
    table = Warehouse.in_scratch(spark).table(ITEMS)
    values = {10 * number: "a" for number in range(34 + 2 * cores)}
    table.replace(rows(spark, values))
    assert read_contents(table) == values
    assert widest_stage() <= max(2 * cores, 8)


def test_update_preserves_row_order_without_sorting(spark, warehouse, monkeypatch):
    table = warehouse.table(
        Relation("marts", "sorted_items", partition_by="'all'", sort_by=("id",))
    )
    table.replace(rows(spark, {3: "c", 1: "a", 2: "b"}))
    monkeypatch.setattr(
        type(table.read()),
        "sortWithinPartitions",
        lambda *_: pytest.fail("the rows were sorted"),
    )
    update(
        table,
        lambda df: df,
        lambda df: df.selectExpr("id", "upper(value) AS value"),
        track="id",
    )
    assert list(map(tuple, table.read().collect())) == [(1, "A"), (2, "B"), (3, "C")]


def test_compaction_does_not_shuffle(spark, items, monkeypatch):
    for batch in ({1: "a", 11: "b"}, {2: "c", 12: "d"}):
        items.append(rows(spark, batch))
    monkeypatch.setattr(
        Table, "gather", lambda *_, **__: pytest.fail("the rows were shuffled")
    )
    assert compact(items).partitions() == {"0": 1, "1": 1}
    assert read_contents(items) == {1: "a", 2: "c", 11: "b", 12: "d"}
