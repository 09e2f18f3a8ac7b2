"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place exposes partial writes to readers and loses data if the job fails.
Instead, every write goes to a new folder, and a small manifest then lists the folders of the next version.
A job that fails before committing the manifest leaves the table unchanged and is safe to rerun.

In a partitioned table each data file has its own folder, ``<partition>_<split>_<task>``, so that a
version can drop individual files.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.frames import union_all
from farehouse.session import read_paths, with_settings
from farehouse.storage import catalog, files

_PARTITION_COLUMN = "table_partition"
# Unlike Spark's default codec, zstd compresses hexadecimal keys, which account for much of a table's size.
_CODEC = "zstd"
# Concurrent writers avoid a sort by output folder. Beyond this many folders, Spark sorts the remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# SQL expression for a row's source folder in a partitioned table, as listed in the manifest.
FOLDER_EXPR = "substring_index(substring_index(_metadata.file_path, '/', -4), '/', 3)"


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table that does not exist yet.

    Attributes:
        columns: SQL type by column name. A column missing from a folder is read as null.
        folders: data folders, relative to the table path.
        partition_by: the SQL partition expression, if any.
        dropped_columns: columns removed from ``columns`` that may still be present in the data files.
        progress: the last committed position of each source, such as a stream's micro-batch ID.
        notes: commit metadata for downstream jobs.
    """

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    dropped_columns: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def next(self, **overrides) -> "Version":
        """Return the next version, inheriting every field except ``notes``."""
        return replace(self, number=self.number + 1, **{"notes": {}, **overrides})

    def partitions(self) -> Counter[str]:
        """Count the folders in each partition."""
        return Counter(map(_get_partition, self.folders))

    def only(self, partitions: Collection[str]) -> "Version":
        """Return this version pruned to ``partitions``."""
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if _get_partition(folder) in partitions
            ],
        )

    def only_splits(self, splits: Collection[str]) -> "Version":
        """Return this version pruned to ``splits``, keeping any folders written without a split."""
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if place_of(folder)[1] in ("", *splits)
            ],
        )

    def added_since(self, earlier: "Version") -> "Version":
        """Return this version with only the folders that are not in ``earlier``."""
        existing = set(earlier.folders)
        return replace(
            self, folders=[folder for folder in self.folders if folder not in existing]
        )

    def without(self, partitions: Collection[str]) -> "Version":
        """Return this version with ``partitions`` excluded."""
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if _get_partition(folder) not in partitions
            ],
        )


def place_of(folder: str) -> tuple[str, str]:
    """Parse the partition and split values from a folder path."""
    partition, _, rest = folder.partition("=")[2].partition("_")
    return partition, rest.partition("_")[0]


def _get_partition(folder: str) -> str:
    return place_of(folder)[0]


def _get_write_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _get_base_version(number: int) -> int:
    """Return the base version for a delta manifest, chosen so that any version resolves from a few small deltas."""
    return number & (number - 1)


def get_column_types(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets Spark optimize it away without launching a task."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Table:
    """A table stored at ``path`` that supports a single writer and concurrent readers.

    Attributes:
        name: optional Spark catalog name, repointed to the new version on every commit.
        partition_by: a SQL expression returning a short string of letters, digits and dashes.
        split_by: a SQL expression that subpartitions data for reads. Its value may differ between versions of a row.
        cluster_by: a SQL expression. Within a split, rows with the same value share a data file if they fit.
        sort_by: the sort order within each file, which lets filters on these columns skip row groups.
        written: folders written by this run and not yet deleted.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    partition_by: str | None = None
    split_by: str = "''"
    cluster_by: str = "0"
    sort_by: Sequence[str] = ()
    description: catalog.Description = catalog.Description()
    written: set[str] = field(default_factory=set)

    def version(self, number: int) -> Version:
        if number == 0:
            return Version(partition_by=self.partition_by)
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        if "gone" in manifest:
            retained = self.version(_get_base_version(number)).added_since(
                Version(folders=manifest.pop("gone"))
            )
            manifest["folders"] = retained.folders + manifest["folders"]
        return Version(**manifest)

    def latest(self) -> Version:
        """Find the latest version by binary search, since streaming creates too many manifests to list."""
        upper = 1
        while self._has_version(upper):
            upper *= 2
        first_missing = bisect_left(
            range(upper), True, upper // 2 + 1, key=lambda n: not self._has_version(n)
        )
        return self.version(first_missing - 1)

    def exists(self) -> bool:
        return self._has_version(1)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest. Later commits do not affect the result."""
        version = version or self.latest()
        if not version.columns:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = catalog.columns_to_ddl(version.columns)
        if not version.folders:
            return create_empty_df(self.spark, schema)
        return read_paths(self.spark, schema, self._paths(version))

    def gather(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Rebalance rows by partition, split and cluster key. Spark coalesces and splits shuffle partitions by size."""
        keys = {
            _PARTITION_COLUMN: F.expr(self._place(partition_by)),
            "table_cluster": F.expr(self.cluster_by),
        }
        return df.withColumns(keys).hint("rebalance", *keys).drop(*keys)

    def write(
        self,
        df: DataFrame,
        partition_by: str | None,
        gathered: bool = False,
        sort: bool = True,
    ) -> list[str]:
        """Write ``df`` to new folders, which stay invisible to readers until they are committed.

        Set ``gathered`` to skip the shuffle when ``df`` comes from :meth:`gather` or from stored partitions.
        """
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        if partition_by is None:
            df.write.parquet(target)
            folders = [folder]
        else:
            task_folder = F.expr(
                f"concat({self._place(partition_by)}, '_', spark_partition_id())"
            )
            output_df = (df if gathered else self.gather(df, partition_by)).withColumn(
                _PARTITION_COLUMN, task_folder
            )
            output_df = (
                output_df.sortWithinPartitions(_PARTITION_COLUMN, *self.sort_by)
                if sort
                else output_df
            )
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                target, compression=_CODEC
            )
            folders = [
                f"{folder}/{name}" for name in files.list_names(self.spark, target)
            ]
        self.written.update(folders or [folder])
        return folders

    def write_again(
        self, version: Version, transform: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Rewrite ``version`` via :meth:`write`, applying a ``transform`` that filters or updates individual rows.

        The rows were sorted on their initial write, so no shuffle or sort is needed. Each new file contains the
        sorted runs of the input files that its task read.
        """
        df = replace(
            self, spark=with_settings(self.spark, _CONCURRENT_WRITER_CONF)
        ).read(version)
        return self.write(
            transform(df), version.partition_by, gathered=True, sort=False
        )

    def concatenate(self, version: Version, max_file_bytes: int) -> list[str]:
        """Compact the files of ``version`` into files of up to ``max_file_bytes`` via :meth:`write`.

        Each split of a partition is scanned separately and Spark bin-packs its files into tasks, avoiding a shuffle.
        """
        scan_options = {
            "maxPartitionBytes": max_file_bytes,
            "openCostInBytes": 0,
            "minPartitionNum": 1,
        }
        scan_conf = {
            f"spark.sql.files.{name}": str(value)
            for name, value in scan_options.items()
        }
        source = replace(
            self, spark=with_settings(self.spark, _CONCURRENT_WRITER_CONF | scan_conf)
        )
        groups = {}
        for folder in version.folders:
            groups.setdefault(place_of(folder), []).append(folder)
        df = union_all(
            [
                source.read(replace(version, folders=folders))
                for folders in groups.values()
            ]
        )
        return self.write(df, version.partition_by, gathered=True, sort=False)

    def commit(self, version: Version) -> Version:
        """Commit ``version`` as the latest. Raises ``FileExistsError`` on a conflict with another writer."""
        base = self.version(_get_base_version(version.number))
        manifest = asdict(version)
        added = version.added_since(base).folders
        removed = base.added_since(version).folders
        if len(added) + len(removed) < len(version.folders):
            manifest |= {"folders": added, "gone": removed}
        files.create_text(
            self.spark, self._version_file(version.number), json.dumps(manifest)
        )
        self.publish(version)
        return version

    def publish(self, version: Version) -> None:
        """Point the table's Spark catalog name, if it has one, at ``version``.

        The name is a view over an external table, so the swap is atomic for readers. The previous version stays
        registered for running queries, and the external table of the one before it is reused where possible.
        """
        if not self.name:
            return
        stale = self.version(max(version.number - 2, 0))
        new_table, stale_table = (
            f"{self.name}__v{number}" for number in (version.number, stale.number)
        )
        stale_exists = stale.number > 0 and self.spark.catalog.tableExists(stale_table)
        added = version.added_since(stale).folders
        removed = stale.added_since(version).folders
        can_reuse = (
            stale_exists
            and stale.columns == version.columns
            and len(added) < len(version.folders)
        )
        # A job may have failed after registering the stale table but before adding its partitions.
        if can_reuse and catalog.has_partition(
            self.spark, stale_table, stale.folders[-1]
        ):
            catalog.reuse_external_table(
                self.spark, stale_table, new_table, self.path, added, removed
            )
        else:
            catalog.create_external_table(
                self.spark, new_table, version.columns, self.path, version.folders
            )
            if stale_exists:
                self.spark.sql(f"DROP TABLE {stale_table}")
        query = f"SELECT {', '.join(map(catalog.identifier, version.columns))} FROM {new_table}"
        catalog.create_view(
            self.spark, self.name, query, version.columns, self.description
        )

    def replace(self, df: DataFrame, gathered: bool = False, **overrides) -> Version:
        """Overwrite the table with ``df`` via :meth:`write`. ``overrides`` sets additional version fields."""
        base = self.latest()
        folders = self.write(df, self.partition_by, gathered)
        updated = replace(
            base,
            columns=get_column_types(df),
            partition_by=self.partition_by,
            dropped_columns=[],
        )
        return self.commit(updated.next(folders=folders, **overrides))

    def append(
        self, df: DataFrame, replacing: Collection[str] = (), **overrides
    ) -> Version:
        """Append ``df``, which must match the table schema, overwriting any partitions listed in ``replacing``."""
        base = self.latest()
        if base.number == 0:
            return self.replace(df, **overrides)
        if get_column_types(df) != base.columns:
            raise ValueError(
                f"{self.path} has the columns {base.columns}, not {get_column_types(df)}"
            )
        folders = base.without(replacing).folders + self.write(df, base.partition_by)
        return self.commit(base.next(folders=folders, **overrides))

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the folders that no retained version references: superseded data and orphans from failed jobs.

        Before deleting them, the caller must ensure that no job is writing to the table.
        """
        used, unused = self._used_folders(keep_versions), []
        for parent in (
            f"data/{name}" for name in files.list_names(self.spark, f"{self.path}/data")
        ):
            subfolders = {
                f"{parent}/{name}"
                for name in files.list_names(self.spark, f"{self.path}/{parent}")
            }
            if parent not in used:
                unused += sorted(subfolders - used) if subfolders & used else [parent]
        return [f"{self.path}/{folder}" for folder in unused]

    def free_own_outdated(self, keep_versions: int) -> None:
        """Delete folders written by this run that no retained version references. Call only between writes."""
        if not self.written:
            return
        expired = self.written - self._used_folders(keep_versions)
        self.written.difference_update(expired)
        live_writes = {_get_write_folder(folder) for folder in self.written}
        for folder in {
            (
                folder
                if _get_write_folder(folder) in live_writes
                else _get_write_folder(folder)
            )
            for folder in expired
        }:
            files.remove_own_folder(self.spark, f"{self.path}/{folder}")

    def _used_folders(self, keep_versions: int) -> set[str]:
        retained_versions = range(self.latest().number, 0, -1)[: max(keep_versions, 1)]
        return {
            folder
            for number in retained_versions
            for folder in self.version(number).folders
        }

    def _place(self, partition_by: str) -> str:
        return f"concat_ws('_', {partition_by}, ifnull({self.split_by}, ''))"

    def _has_version(self, number: int) -> bool:
        return files.exists(self.spark, self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _paths(self, version: Version) -> list[str]:
        return [f"{self.path}/{folder}" for folder in version.folders]
