import pytest
from pyspark.errors import AnalysisException

from tillroll.llm import cluster


def test_materialized_result_is_readable_after_jvm_cleanup(spark):
    counts_df = cluster.written_out(
        spark.range(100).selectExpr("id % 3 AS rest").groupBy("rest").count()
    )
    cluster.trigger_jvm_cleanup(spark)
    assert sorted(counts_df.collect()) == [(0, 34), (1, 33), (2, 33)]


def test_temporary_files_are_deleted_on_context_exit(spark):
    with cluster.written_out_briefly(spark.range(5)) as df:
        files = df.inputFiles()
        assert df.count() == 5
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.read.parquet(*files)


def test_broadcasts_only_within_row_threshold(spark, configure):
    configure(cluster.BROADCAST_ROWS_CONF_KEY, 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert cluster.broadcast_if_small(small_df) is not small_df
    assert (
        cluster.broadcast_if_small(large_df) is large_df
        and cluster.broadcast_if_small(small_df, count=6) is small_df
    )
