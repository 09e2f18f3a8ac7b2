"""A layered warehouse under one root folder, with one Spark catalog database per layer."""

import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farehouse.storage import catalog, files
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.table import Table

DEFAULT_LAYER = "TRANSFORM"
LAYERS = ("RAW", "TRANSFORM", "MARTS")


def normalize_layer_name(name: str | None = None) -> str:
    """Trim and uppercase a layer name, falling back to the default layer if it is missing or blank."""
    return (name or "").strip().upper() or DEFAULT_LAYER


@dataclass(frozen=True)
class Relation:
    """The location and storage configuration of a table or view.

    Attributes:
        materialization: 'view', 'table' (overwritten by each build) or 'incremental' (upserted).
        partition_by, split_by, cluster_by, sort_by: see :class:`Table`.
        key: the merge key columns of an incremental table.
        reads: upstream dependencies, either the raw table or other models.
    """

    layer: str | None
    name: str
    materialization: str = "table"
    partition_by: str | None = None
    split_by: str = "''"
    cluster_by: str = "0"
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    reads: tuple["Relation", ...] = ()
    description: catalog.Description = catalog.Description()


class Warehouse:
    """The tables under ``root``, named ``<prefix><layer>.<name>`` in SQL.

    Warehouses that share a catalog need distinct prefixes. If ``prefix`` is None, the warehouse is not
    registered in the catalog and does not support views.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = "") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._written: dict[str, set[str]] = defaultdict(set)
        self._created_layers: set[str] = set()

    @classmethod
    def in_scratch(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application ends.

        Entries in a shared metastore would outlive it, so set ``in_catalog`` only if a job needs them.
        """
        return cls(
            spark,
            create_scratch_folder(spark),
            f"trial_{uuid.uuid4().hex[:12]}_" if in_catalog else None,
        )

    @property
    def in_catalog(self) -> bool:
        return self.prefix is not None

    def exists(self) -> bool:
        """Return whether the root folder contains any layer."""
        return any(name in LAYERS for name in files.list_names(self.spark, self.root))

    def create_layer(self, name: str | None = None) -> None:
        """Create a layer's folder and database if they are missing."""
        layer = normalize_layer_name(name)
        if layer in self._created_layers:
            return
        files.make_folder(self.spark, f"{self.root}/{layer}")
        if self.in_catalog:
            catalog.create_database(
                self.spark, self.prefix + layer, f"{self.root}/{layer}"
            )
        self._created_layers.add(layer)

    def sql_name(self, relation: Relation) -> str:
        if not self.in_catalog:
            raise ValueError(
                f"{relation.name} has no name in SQL, as its warehouse is not in the catalog"
            )
        return f"{self.prefix}{normalize_layer_name(relation.layer)}.{relation.name}"

    def table(self, relation: Relation) -> Table:
        """Return a writable table for the relation."""
        self.create_layer(relation.layer)
        path = self._path(relation)
        name = self.sql_name(relation) if self.in_catalog else None
        layout = (
            relation.partition_by,
            relation.split_by,
            relation.cluster_by,
            relation.sort_by,
        )
        return Table(
            self.spark, path, name, *layout, relation.description, self._written[path]
        )

    def stored_tables(self, relations: Iterable[Relation] = ()) -> list[Table]:
        """List all tables written by any job, using the definitions in ``relations`` where available."""
        relations_by_name = {
            (normalize_layer_name(relation.layer), relation.name): relation
            for relation in relations
        }
        tables = (
            self.table(relations_by_name.get((layer, name), Relation(layer, name)))
            for layer in LAYERS
            for name in files.list_names(self.spark, f"{self.root}/{layer}")
        )
        return [table for table in tables if table.exists()]

    def store(self, relation: Relation, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the committed version."""
        table = self.table(relation)
        return table.read(table.replace(df))

    def create_view(self, relation: Relation, query: str) -> None:
        self.create_layer(relation.layer)
        columns = self.spark.sql(query).columns if relation.description.columns else ()
        catalog.create_view(
            self.spark, self.sql_name(relation), query, columns, relation.description
        )

    def read(self, relation: Relation) -> DataFrame:
        """Read the latest version of a table, or a view registered in the catalog."""
        if relation.materialization == "view":
            return self.spark.table(self.sql_name(relation))
        return Table(self.spark, self._path(relation)).read()

    def register(self, relations: Iterable[Relation] = ()) -> None:
        """Register all stored tables in the catalog, which starts empty in a session without a metastore."""
        for table in self.stored_tables(relations):
            table.publish(table.latest())

    def _path(self, relation: Relation) -> str:
        return f"{self.root}/{normalize_layer_name(relation.layer)}/{relation.name}"
