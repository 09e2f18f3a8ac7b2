"""Copy-on-write merge, update and compaction, whose cost scales with the affected files rather than the table size."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farehouse.operators.versions import version_rank
from farehouse.session import run_concurrently
from farehouse.storage import files
from farehouse.storage.scratch import materialize, passing_scratch
from farehouse.storage.table import (
    FOLDER_EXPR,
    Table,
    Version,
    get_column_types,
    place_of,
)

# Size limit for broadcasting deleted row positions, measured in keys (tens of megabytes).
MAX_BROADCAST_KEYS = 500_000
# Deletes are encoded as bitmaps with one bit per row. A block's bitmap is at most the size of _KEYS_PER_BLOCK keys.
_BLOCK_ROWS, _KEYS_PER_BLOCK = 4096, 16
# Maximum size of the IN filter on the first key column when scanning for matches. Above this, a range filter is used.
MAX_LISTED_VALUES = 1000
SMALL_FILE_BYTES = 32 * 1024 * 1024

# SQL for a row's physical location. A folder has multiple files only if the session limits records per file.
_ROW_LOCATION_EXPR = f"struct({FOLDER_EXPR} AS folder, xxhash64(_metadata.file_name) AS file, _metadata.row_index AS position)"


def _evolve_schema(table: Table, base: Version, columns: dict[str, str]) -> Version:
    """Evolve ``base`` to the schema in ``columns``, filling added columns with null and dropping removed ones.

    This is a metadata-only change unless a type changes or a dropped column with stale values is re-added.
    """
    has_type_change = any(
        base.columns.get(name, data_type) != data_type
        for name, data_type in columns.items()
    )
    if not has_type_change and columns.keys().isdisjoint(base.dropped_columns):
        dropped_columns = sorted(
            {*base.dropped_columns, *base.columns} - columns.keys()
        )
        return replace(base, columns=columns, dropped_columns=dropped_columns)
    column_exprs = {
        name: F.col(name) if name in base.columns else F.lit(None) for name in columns
    }
    aligned_df = table.read(base).select(
        [expr.cast(columns[name]).alias(name) for name, expr in column_exprs.items()]
    )
    folders = table.write(aligned_df, base.partition_by, gathered=True)
    return replace(base, columns=columns, dropped_columns=[], folders=folders)


def _build_pushdown_filter(source_df: DataFrame, column: str) -> Column:
    """Build a predicate from the source values of ``column`` so that Parquet can skip non-matching row groups."""
    values = source_df.select(column).distinct().limit(MAX_LISTED_VALUES + 1).collect()
    target_col = F.col(column)
    if len(values) > MAX_LISTED_VALUES:
        return (
            target_col.between(*source_df.agg(F.min(column), F.max(column)).first())
            | target_col.isNull()
        )
    return (
        target_col.isin([value for (value,) in values if value is not None])
        | target_col.isNull()
    )


def find_matches(
    table: Table,
    target: Version,
    source: Version,
    key: Sequence[str],
    newer_by: Sequence[str] = (),
    track: str = "NULL",
) -> DataFrame:
    """Return one row per matched key, with ``wins`` indicating whether the source row replaces the target row.

    ``folder``, ``file`` and ``position`` locate the row to discard.
    Reads only the keys, version columns and the target's ``track`` value, and only in the source's partitions.
    """
    source_df = table.read(source)
    rank = version_rank(newer_by)
    source_aliases = (f"offered_{name}" for name in (*key, "rank", "row_address"))
    source_keys_df = source_df.select(*key, rank, F.expr(_ROW_LOCATION_EXPR)).toDF(
        *source_aliases
    )
    target_df = table.read(target.only(source.partitions())).withColumn(
        "stored_address", F.expr(_ROW_LOCATION_EXPR)
    )
    delete_location_expr = "if(wins, stored_address, offered_row_address) AS loser"
    should_update = F.col("offered_rank") > rank if newer_by else F.lit(True)
    return (
        target_df.filter(_build_pushdown_filter(source_df, key[0]))
        .join(
            source_keys_df,
            [F.col(name).eqNullSafe(F.col(f"offered_{name}")) for name in key],
        )
        .withColumn("wins", should_update)
        .selectExpr("wins", delete_location_expr, f"string({track}) AS tracked")
        .select("wins", "loser.*", "tracked")
    )


def _exclude_row_positions(
    rows: DataFrame, losers: DataFrame, broadcast: bool
) -> DataFrame:
    """Anti-join ``rows`` against the row positions in ``losers``, encoded as per-block bitmaps of 64-bit words."""
    bitmaps_df = (
        losers.groupBy("folder", "file", F.expr("position div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(position & 63))) AS bits"))
        .groupBy("folder", "file", F.expr(f"word div {_BLOCK_ROWS // 64}"))
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))))
        .toDF("lost_folder", "lost_file", "lost_block", "lost_words")
    )
    is_deleted = F.expr(
        "stored_address.folder = lost_folder AND stored_address.file = lost_file"
        f" AND stored_address.position div {_BLOCK_ROWS} = lost_block AND bit_get("
        "try_element_at(lost_words, stored_address.position div 64), int(stored_address.position & 63)) = 1"
    )
    with_location_df = rows.withColumn("stored_address", F.expr(_ROW_LOCATION_EXPR))
    return with_location_df.join(
        F.broadcast(bitmaps_df) if broadcast else bitmaps_df, is_deleted, "left_anti"
    ).drop("stored_address")


def _group_folders_by_size(sizes: Mapping[str, int], limit: int) -> list[list[str]]:
    """Bin-pack folders into groups of total size at most ``limit``. All oversized folders share one separate group."""
    groups = [[folder for folder, size in sizes.items() if size > limit]]
    remaining_capacity = 0
    for folder, size in sizes.items():
        if size <= limit:
            if size > remaining_capacity:
                groups.append([])
                remaining_capacity = limit
            groups[-1].append(folder)
            remaining_capacity -= size
    return [group for group in groups if group]


def _remove_superseded_rows(
    table: Table, version: Version, losers: DataFrame, delete_stats: Mapping[str, Row]
) -> list[str]:
    """Remove the rows identified by ``losers`` from one side of a merge and return the resulting folders.

    Only files with deleted rows are rewritten. To avoid shuffling their data, the deleted positions are broadcast,
    with files processed in groups that fit the broadcast limit.
    """
    unchanged_folders, folders_to_rewrite = [
        folder for folder in version.folders if folder not in delete_stats
    ], list(delete_stats)
    if sum(stats.rows for stats in delete_stats.values()) > MAX_BROADCAST_KEYS:
        row_counts = (
            table.read(replace(version, folders=folders_to_rewrite))
            .groupBy(F.expr(FOLDER_EXPR))
            .count()
            .collect()
        )
        folders_to_rewrite = [
            folder
            for folder, row_count in row_counts
            if row_count > delete_stats[folder].rows
        ]
    bitmap_sizes = {
        name: _KEYS_PER_BLOCK
        * min(delete_stats[name].rows, delete_stats[name].last // _BLOCK_ROWS + 1)
        for name in folders_to_rewrite
    }

    def rewrite(folders: list[str]) -> list[str]:
        can_broadcast = sum(map(bitmap_sizes.get, folders)) <= MAX_BROADCAST_KEYS
        exclude_deleted = partial(
            _exclude_row_positions,
            losers=losers.filter(F.col("folder").isin(folders)),
            broadcast=can_broadcast,
        )
        affected = replace(version, folders=folders)
        return (
            table.write_again(affected, exclude_deleted)
            if can_broadcast
            else table.write(
                exclude_deleted(table.read(affected)), version.partition_by
            )
        )

    return unchanged_folders + [
        folder
        for folders in _group_folders_by_size(bitmap_sizes, MAX_BROADCAST_KEYS)
        for folder in rewrite(folders)
    ]


def _resolve_matches(
    table: Table,
    target: Version,
    source: Version,
    key: Sequence[str],
    newer_by: Sequence[str],
    track: str,
) -> tuple[list[str], dict]:
    """Deduplicate keys across the source and target, and return the resulting folders and merge metrics."""
    matches_df, delete_stats = None, []
    if target.only(source.partitions()).folders:
        matches_df = materialize(
            find_matches(table, target, source, key, newer_by, track)
        )
        agg_exprs = (
            "count(*) AS rows",
            "max(position) AS last",
            "collect_set(tracked) AS tracked",
        )
        delete_stats = (
            matches_df.groupBy("wins", "folder").agg(*map(F.expr, agg_exprs)).collect()
        )

    def apply_deletes(version: Version, is_target: bool) -> list[str]:
        stats_by_folder = {
            stats.folder: stats for stats in delete_stats if stats.wins == is_target
        }
        if not stats_by_folder:
            return version.folders
        return _remove_superseded_rows(
            table,
            version,
            matches_df.filter(F.col("wins") == is_target),
            stats_by_folder,
        )

    def resolve_source() -> tuple[list[str], int, list[str]]:
        folders = apply_deletes(source, False)
        upserted_df = table.read(replace(source, folders=folders))
        return (
            folders,
            *upserted_df.agg(
                F.count("*"), F.collect_set(F.expr(f"string({track})"))
            ).first(),
        )

    target_folders, (source_folders, upserted_count, touched_values) = run_concurrently(
        table.spark, [partial(apply_deletes, target, True), resolve_source]
    )
    updated_count = sum(stats.rows for stats in delete_stats if stats.wins)
    touched_values = sorted(
        {
            *touched_values,
            *(value for stats in delete_stats if stats.wins for value in stats.tracked),
        }
    )
    return target_folders + source_folders, {
        "inserted": upserted_count - updated_count,
        "updated": updated_count,
        "touched": touched_values,
    }


def merge(
    table: Table,
    source_df: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str] = (),
    widen: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    track: str | None = None,
    before_commit: Callable[[DataFrame], None] | None = None,
    **version_fields,
) -> Version:
    """Upsert ``source_df`` into the table: update matched rows, insert unmatched rows and delete nothing.

    The source is computed and written once, and the table adopts its schema. The new version's notes
    record the ``inserted`` and ``updated`` row counts, and are empty if the merge creates the table.

    Args:
        key: Merge key columns, compared with null-safe equality. Keys must be unique in the source, and rows
            with the same key must be in the same partition. The first column is used for row group pruning.
        newer_by: If set, a matched row is updated only when the source row ranks higher on these columns.
        widen: Adds derived columns to the source after repartitioning, to avoid shuffling them.
        track: A low-cardinality column. Values whose rows may have changed are listed in the notes as ``touched``.
        before_commit: Callback that receives the merged table before the commit and can raise to abort the merge.
        version_fields: Additional fields to set on the new version.
    """
    target = table.latest()
    if target.partition_by is None:
        raise ValueError(f"{table.path} must be partitioned to be merged into")
    source_df = widen(table.gather(source_df, target.partition_by))
    target = _evolve_schema(table, target, get_column_types(source_df))
    source = replace(
        target, folders=table.write(source_df, target.partition_by, gathered=True)
    )
    folders, notes = source.folders, {}
    if target.number:
        with passing_scratch(table.spark):
            folders, notes = _resolve_matches(
                table, target, source, key, newer_by, track or "NULL"
            )
    merged = target.next(folders=folders, notes=notes, **version_fields)
    if before_commit:
        before_commit(table.read(merged))
    return table.commit(merged)


def update(
    table: Table,
    row_filter: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    track: str,
) -> Version:
    """Apply ``transform`` to data files with rows matching ``row_filter``, recording ``track`` as in :func:`merge`.

    ``transform`` must preserve the schema, leave non-matching rows unchanged and keep every row in its partition.
    """
    current, touched_by_folder = table.latest(), {}
    if current.folders:
        matched_df = row_filter(
            table.read(current).withColumn("stored_folder", F.expr(FOLDER_EXPR))
        )
        touched_by_folder = dict(
            matched_df.groupBy("stored_folder").agg(F.collect_set(track)).collect()
        )
    notes = {
        "touched": sorted(
            {str(value) for values in touched_by_folder.values() for value in values}
        )
    }
    superseded = replace(current, folders=list(touched_by_folder))
    return _commit_replacement(
        table, current, superseded, table.write_again(superseded, transform), notes
    )


def compact(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> Version:
    """Compact co-located small files left by repeated merges. Large files and table contents are unchanged."""
    current = table.latest()
    small_folders = [
        folder
        for folder in current.folders
        if files.size(table.spark, f"{table.path}/{folder}") < small_bytes
    ]
    group_counts = Counter(map(place_of, small_folders))
    folders_to_compact = [
        folder for folder in small_folders if group_counts[place_of(folder)] > 1
    ]
    if not folders_to_compact:
        return current
    superseded = replace(current, folders=folders_to_compact)
    return _commit_replacement(
        table,
        current,
        superseded,
        table.concatenate(superseded, 2 * small_bytes),
        {"touched": []},
    )


def _commit_replacement(
    table: Table,
    current: Version,
    superseded: Version,
    new_folders: list[str],
    notes: dict,
) -> Version:
    return table.commit(
        current.next(
            folders=current.added_since(superseded).folders + new_folders, notes=notes
        )
    )
