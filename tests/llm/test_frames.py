import pytest
from pyspark.sql import functions as F

from farehouse.llm.frames import split_by_bloom_filter, with_group_aggregates
from farehouse.session import with_settings


def test_skewed_group_is_fully_aggregated_and_joined_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    df = (
        with_settings(spark, shuffle_join_conf)
        .range(9000)
        .selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id) AS key")
    )
    joined = with_group_aggregates(df, "key", "count(*) AS size", having="size > 1")
    assert joined.columns == ["key", "doc_id", "size"]
    result = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result["doc_id"]) == list(range(0, 9000, 3))
    assert set(result["size"]) == {3000}
    assert result["task"].value_counts().max() < 1000


@pytest.mark.parametrize("blocks, most", [(1, 20_000), (250, 2180)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, blocks, most
):
    docs = spark.range(20_000).selectExpr(
        "id AS block", "nullif(int(id % 10000 - 5000), 1) AS doc_id", "'b' AS bits"
    )
    ids = spark.range(-5000, 5000, 10).toDF("doc_id")
    candidates, unmatched = (
        df.collect() for df in split_by_bloom_filter(docs, ids, blocks)
    )
    assert sorted(candidates + unmatched) == docs.collect()
    assert all(row.block % 10 for row in unmatched)
    assert len(candidates) <= most
