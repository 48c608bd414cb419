"""Standardize categorical columns in the raw tables so that each code has a single spelling.

Values are normalized to Unicode NFC, trimmed and compared in lower case. A value that matches a
canonical code is replaced by that code, and any other by its most frequent variant. Blank values
become null. Synonyms are not merged.
"""

import unicodedata
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse import domain
from funnelhouse.concurrency import run_concurrently
from funnelhouse.functions.columns import explode_rows
from funnelhouse.operators.joins import salted_join, union_by_name
from funnelhouse.sources.feeds import Feed, RawTables
from funnelhouse.sources.files import join_path
from funnelhouse.sources.runs import RunStore
from funnelhouse.sources.scratch import stage

# The expected codes for each categorical column.
CANONICAL_CODES = {
    "country": domain.COUNTRIES,
    "device": domain.DEVICES,
    "marketing_channel": domain.CHANNELS,
    "kyc_status": domain.KYC_STATUSES,
    "card_type": domain.CARD_TYPES,
    "category": domain.MAIN_CATEGORIES,
    "merchant_country": domain.COUNTRIES,
    "transaction_type": domain.TRANSACTION_TYPES,
    "step_name": domain.STEP_NAMES,
}
MAPPING_FILE = "code_mapping.parquet"

_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 64


def standardize_codes(raw: RawTables, output_dir: str) -> DataFrame:
    """Publish the five standardized tables and the code mapping in one run, and return the mapping.

    The run directory has the same layout as a landing directory, so any query can read it.
    """
    spark = raw.users.sparkSession
    with RunStore(spark, output_dir).publishing() as run_dir:
        code_mapping(raw).write.parquet(join_path(run_dir, MAPPING_FILE))
        mapping = spark.read.parquet(join_path(run_dir, MAPPING_FILE))

        def write_table(feed: Feed, df: DataFrame) -> None:
            for column in _coded_columns(feed):
                df = _apply_code_mapping(df, column, mapping)
            df.write.parquet(join_path(run_dir, f"{feed.table}.parquet"))

        run_concurrently(
            spark, (partial(write_table, feed, df) for feed, df in raw.by_feed())
        )
    return mapping


def code_mapping(raw: RawTables) -> DataFrame:
    """Build the mapping from raw values to standardized codes.

    Returns ``clean_value``, ``is_listed`` and ``row_count`` per table, column and ``raw_value``.
    """

    # Spark has no built-in Unicode normalization. The UDF only runs on distinct values.
    @F.udf("string", useArrow=True)
    def normalize_nfc(value: str | None) -> str | None:
        return value and unicodedata.normalize("NFC", value)

    def unpivot_codes(feed: Feed) -> Column:
        return explode_rows(
            {"table_name": feed.table, "column_name": name, "raw_value": F.col(name)}
            for name in _coded_columns(feed)
        )

    trimmed = F.regexp_replace(normalize_nfc("raw_value"), _TRIM_PATTERN, "")
    value_counts = stage(
        union_by_name(df.select(unpivot_codes(feed)) for feed, df in raw.by_feed())
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("spelling", F.nullif(trimmed, F.lit("")))
        .withColumn(
            "folded",
            F.collate(F.lower(F.collate("spelling", "UNICODE")), "UTF8_BINARY"),
        ),
        "codes",
    )
    most_frequent = (
        value_counts.groupBy("column_name", "folded", "spelling")
        .agg((-F.sum("row_count")).alias("rarity"))
        .groupBy("column_name", "folded")
        .agg(F.min(F.struct("rarity", "spelling"))["spelling"].alias("favourite"))
    )
    canonical_code = F.coalesce(
        *(
            F.when(
                (F.col("column_name") == name) & (F.col("folded") == code.lower()), code
            )
            for name, codes in CANONICAL_CODES.items()
            for code in codes
        )
    )
    return value_counts.join(most_frequent, ["column_name", "folded"], "left").select(
        "table_name",
        "column_name",
        "raw_value",
        F.coalesce(canonical_code, "favourite").alias("clean_value"),
        canonical_code.isNotNull().alias("is_listed"),
        "row_count",
    )


def _coded_columns(feed: Feed) -> list[str]:
    return [name for name in feed.columns if name in CANONICAL_CODES]


def _apply_code_mapping(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace changed values, using a broadcast join for a small lookup and a salted join if not."""
    raw = F.col("raw_value")
    clean = F.col("clean_value")
    changes = mapping.where((F.col("column_name") == column) & ~raw.eqNullSafe(clean))
    estimated_bytes = (
        changes.agg(F.sum(2 * F.octet_length(raw) + _BYTES_PER_ROW)).first()[0] or 0
    )
    replacements = changes.select(raw.alias(column), F.struct(clean).alias("_fix"))
    if estimated_bytes <= _MAX_BROADCAST_BYTES:
        joined = df.join(F.broadcast(replacements), column, "left")
    else:
        joined = salted_join(df, replacements, [column], "left")
    value = F.when(F.col("_fix").isNull(), F.col(column)).otherwise(
        F.col("_fix.clean_value")
    )
    return joined.withColumn(column, value).select(*df.columns)
