"""Write a large table to a few output partitions, such as months, without a sort or shuffle."""

import uuid

from pyspark.sql import DataFrame

MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Four years of monthly partitions. Each open file buffers at most one compressed row group.
_MAX_CONCURRENT_WRITERS = 48


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return the batch or streaming DataFrame with concurrent output file writers enabled.

    By default, a task in a partitioned write has one file open and first sorts all its rows,
    uncompressed, by output partition. With concurrent writers it keeps one file open per partition,
    and sorts only the rows that remain once it reaches the open file limit.

    Unless its session already enables concurrent writers, the DataFrame is moved to a copy of the
    session that does, leaving the caller's configuration unchanged.
    """
    spark = df.sparkSession
    if int(spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING)) > 0:
        return df
    writer_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        writer_session.conf.set(key, value)
    writer_session.conf.set(MAX_CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)

    view = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
