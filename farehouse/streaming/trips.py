"""Incrementally update the fact table and marts from a stream of loaded rows.

A correction can arrive months late and must retract the old values, and a pickup dated years in
the future would advance any watermark past all real trips. The stream is therefore stateless and has
no watermark: state lives in a stored trip table, and the marts are refreshed from its changes.

A valid row replaces a stored trip only if its version is greater, so the results do not depend on
how rows are ordered or batched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farehouse.models import relations, staging
from farehouse.models.fact import FACT_COLUMNS, latest_trips
from farehouse.models.marts import Mart
from farehouse.plans.build import merge_fact
from farehouse.plans.refresh import refresh_marts
from farehouse.sources.fields import TRIP_KEY
from farehouse.storage.warehouse import Relation, Warehouse
from farehouse.streaming.batches import MicroBatch, build_foreach_batch_writer

# The staging columns needed to clean trips and derive the inputs of every mart.
MART_FIELDS = (
    *TRIP_KEY,
    "pickup_at",
    "dropoff_at",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def _build_upsert_writer(
    warehouse: Warehouse,
    rows: DataFrame,
    checkpoint: str,
    relation: Relation,
    columns: Sequence[str],
    zones: DataFrame,
    marts: Sequence[Mart],
    version: Sequence[str],
) -> DataStreamWriter:
    table = warehouse.table(relation)

    def upsert_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            trips_df = latest_trips(batch.rows, version)
            merge_fact(
                warehouse,
                trips_df,
                zones,
                columns,
                relation,
                newer_by=version,
                progress=batch.recorded_in(table),
            )
        refresh_marts(warehouse, marts, source=relation)

    tables_to_vacuum = [table, *(warehouse.table(mart.relation) for mart in marts)]
    return build_foreach_batch_writer(
        rows.filter(staging.IS_VALID), checkpoint, upsert_batch, tables_to_vacuum
    )


def upsert_trips(
    warehouse: Warehouse,
    rows: DataFrame,
    checkpoint: str,
    zones: DataFrame,
    marts: Sequence[Mart] = (),
) -> DataStreamWriter:
    """Upsert each batch of typed ``rows`` into the fact table, then refresh ``marts`` for the affected dates."""
    return _build_upsert_writer(
        warehouse,
        rows,
        checkpoint,
        relations.FACT,
        FACT_COLUMNS,
        zones,
        marts,
        version=["loaded_at"],
    )


def maintain_mart(
    warehouse: Warehouse,
    rows: DataFrame,
    checkpoint: str,
    zones: DataFrame,
    mart: Mart,
    version: Sequence[str] = ("loaded_at",),
) -> DataStreamWriter:
    """Incrementally update one mart without the fact table, storing only the trip columns that the mart needs.

    ``rows`` must contain ``MART_FIELDS`` and the ``version`` columns, which order the versions of a trip.
    """
    columns = list(
        dict.fromkeys([*TRIP_KEY, *version, "pickup_at", "pickup_date", *mart.inputs])
    )
    projected_df = rows.select(*MART_FIELDS, *version)
    relation = relations.mart_source_relation(mart.relation)
    return _build_upsert_writer(
        warehouse, projected_df, checkpoint, relation, columns, zones, [mart], version
    )
