"""Read the unparsed, numbered lines of a CSV delivery from a landed table or from the files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.operators.joins import make_lookup_join, union_by_name
from funnelhouse.sources.feeds import FEEDS, Feed, read_table
from funnelhouse.sources.files import join_path, list_names
from funnelhouse.sources.scratch import materialize, new_scratch_dir

LINES_SCHEMA = "file_id long, line_no long, feed string, line_text string"


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a delivery's lines from the landed ``csv_lines`` table."""
    return read_table(spark, data_dir, "csv_lines", LINES_SCHEMA)


def read_file_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a delivery's lines from each feed's ``<feed>.csv`` file or ``<feed>`` directory.

    ``file_id`` is the ``xxhash64`` of the file's URI. A missing feed is an error, because loading
    without it would empty its table.

    Large files are read by many tasks, one split each. The lines are staged once in the shared
    scratch directory so that the splits stay stable. Line numbers are then derived from the line
    counts of the file's preceding splits, without shuffling the lines.
    """
    text_df = union_by_name(_read_feed_text(spark, csv_dir, feed) for feed in FEEDS)
    staging_dir = new_scratch_dir(spark, "csv_text")
    text_df.write.partitionBy("feed").parquet(staging_dir)
    staged_df = spark.read.schema(text_df.schema).parquet(staging_dir)

    split_key = ["file_id", "part_start"]
    size = F.col("size")
    lines_before = (
        F.sum(size).over(Window.partitionBy("file_id").orderBy("part_start")) - size
    )
    offsets_df = materialize(
        staged_df.groupBy(*split_key)
        .agg(F.count("*").alias("size"), F.min("read_order").alias("first"))
        .select(*split_key, (lines_before + 1 - F.col("first")).alias("offset"))
    )
    join_offsets = make_lookup_join(offsets_df, split_key)
    line_no = F.col("read_order") + F.col("offset")
    return join_offsets(staged_df).select(
        "file_id", line_no.alias("line_no"), "feed", "line_text"
    )


def _read_feed_text(spark: SparkSession, csv_dir: str, feed: Feed) -> DataFrame:
    names = list_names(spark, csv_dir, f"{{{feed.name},{feed.name}.csv}}")
    if not names:
        raise FileNotFoundError(
            f"{csv_dir} holds neither {feed.name}.csv nor {feed.name}/"
        )
    # A task reads its split sequentially, so the ID increases by one with each line.
    return spark.read.text([join_path(csv_dir, name) for name in names]).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("part_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
        F.lit(feed.name).alias("feed"),
    )
