"""Replay stored rows through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.storage import files
from farehouse.storage.scratch import create_scratch_folder


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    together: Sequence[str],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` as an unordered stream, assigning rows to batches by a hash of the ``together`` columns.

    ``build_writer`` receives the stream and a checkpoint location. The query stops after each batch
    and restarts from that checkpoint when the next batch is available.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    pending_dir = f"{scratch_dir}/pending"
    input_dir = f"{scratch_dir}/inbox"
    df.withColumn(
        "wave", F.pmod(F.xxhash64(*together), F.lit(num_batches))
    ).write.partitionBy("wave").parquet(pending_dir)
    if not files.list_names(spark, pending_dir):
        # One empty batch lets the job create its tables.
        df.write.parquet(f"{pending_dir}/empty")
    files.make_folder(spark, input_dir)
    for batch_dir in files.list_names(spark, pending_dir):
        files.move(spark, f"{pending_dir}/{batch_dir}", f"{input_dir}/{batch_dir}")
        stream_df = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_dir)
        )
        build_writer(stream_df, f"{scratch_dir}/checkpoint").trigger(
            availableNow=True
        ).start().awaitTermination()
