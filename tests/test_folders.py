"""Tests for partitioned writes with concurrent output file writers."""

from funnelhouse.sources.folders import (
    MAX_CONCURRENT_WRITERS_SETTING,
    with_concurrent_writers,
)
from tests.support import assert_rows_equal, settings


def test_writes_all_rows_when_output_partitions_exceed_writer_limit(spark, tmp_path):
    df = spark.range(180, numPartitions=1).selectExpr(
        "id", "nullif(id % 60, 0) AS folder"
    )
    with_concurrent_writers(df).write.parquet(
        str(tmp_path / "table"), partitionBy="folder"
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "table")), df)


def test_inherits_session_config_and_leaves_no_global_temp_view(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    with settings(spark, {codec_key: "gzip"}):
        assert (
            with_concurrent_writers(spark.range(1)).sparkSession.conf.get(codec_key)
            == "gzip"
        )
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .where("namespace = 'global_temp'")
        .isEmpty()
    )


def test_reuses_session_when_concurrent_writers_are_enabled(spark):
    with settings(spark, {MAX_CONCURRENT_WRITERS_SETTING: "4"}):
        assert with_concurrent_writers(spark.range(1)).sparkSession is spark
