"""Write and read warehouse tables as Parquet, and register them as SQL views.

Tables are published in runs under the warehouse directory. Readers see the latest complete run, so
a failed or interrupted build leaves the previous tables current. Rerun the build to recover.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.concurrency import run_concurrently
from funnelhouse.sources.feeds import RawTables
from funnelhouse.sources.files import join_path, list_names
from funnelhouse.sources.runs import RunStore
from funnelhouse.warehouse import models
from funnelhouse.warehouse.models import Warehouse

_SCHEMAS = {
    "dim_users": models.DIM_USERS_SCHEMA,
    "fct_transactions": models.FCT_TRANSACTIONS_SCHEMA,
    "fct_funnel": models.FCT_FUNNEL_SCHEMA,
}
_FUNNEL_SORT_COLUMNS = ("user_id", "step_order", "event_time")


def write_table(
    rows: DataFrame, name: str, warehouse_dir: str, by_date: bool = False
) -> None:
    """Replace one warehouse table.

    Each ``fct_funnel`` file is sorted by user, step and time, which requires no shuffle. With
    ``by_date``, ``fct_transactions`` is partitioned by day so that date range queries can prune
    partitions. This costs one shuffle, during which Spark splits oversized partitions.
    """
    if name not in _SCHEMAS:
        raise ValueError(f"unknown warehouse table {name!r}")
    with RunStore(rows.sparkSession, warehouse_dir).publishing() as run:
        _write(rows, name, run, by_date)


def rebuild_warehouse(
    raw: RawTables, warehouse_dir: str, by_date: bool = False, unique_users: bool = True
) -> Warehouse:
    """Rebuild all three tables from the feeds, publish them atomically and read them back.

    User totals are computed from the written transaction fact table, so the largest feed is
    parsed only once. See :func:`write_table` and ``models.dim_users`` for the options.
    """
    spark = raw.users.sparkSession
    with RunStore(spark, warehouse_dir).publishing() as run:

        def write_transactions_and_users() -> None:
            fact_df = models.fct_transactions(raw.transactions)
            transactions = _write(fact_df, "fct_transactions", run, by_date)
            users = models.dim_users(
                raw.users, raw.kyc, raw.cards, transactions, unique_users
            )
            _write(users, "dim_users", run)

        def write_funnel() -> None:
            _write(models.fct_funnel(raw.funnel_events), "fct_funnel", run)

        run_concurrently(spark, [write_transactions_and_users, write_funnel])
    return read_warehouse(spark, warehouse_dir)


def republish_warehouse(tables: Warehouse, warehouse_dir: str) -> Warehouse:
    """Atomically replace all three tables, preserving their partitioning, and return them."""
    spark = tables.dim_users.sparkSession
    run_store = RunStore(spark, warehouse_dir)
    transactions_dir = run_store.locate(_SCHEMAS)["fct_transactions"]
    by_date = bool(list_names(spark, transactions_dir, "transaction_date=*"))
    with run_store.publishing() as run:
        named_dfs = tables.by_name().items()
        run_concurrently(
            spark, (partial(_write, df, name, run, by_date) for name, df in named_dfs)
        )
    return read_warehouse(spark, warehouse_dir)


def read_table(spark: SparkSession, name: str, warehouse_dir: str) -> DataFrame:
    """Read the latest published version of a warehouse table."""
    return _read(spark, name, RunStore(spark, warehouse_dir).locate([name])[name])


def read_warehouse(
    spark: SparkSession, warehouse_dir: str, run: int | None = None
) -> Warehouse:
    """Read all three tables as of a published run, defaulting to the latest."""
    folders = RunStore(spark, warehouse_dir).locate(_SCHEMAS, run)
    return Warehouse(
        **{name: _read(spark, name, folder) for name, folder in folders.items()}
    )


def register_warehouse(warehouse: Warehouse) -> Warehouse:
    """Register each table as a temporary view, replacing any existing view of the same name.

    Returns the tables as read from the registered views.
    """
    spark = warehouse.dim_users.sparkSession
    for name, df in warehouse.by_name().items():
        df.createOrReplaceTempView(name)
    return type(warehouse)(**{name: spark.table(name) for name in warehouse.by_name()})


def _write(rows: DataFrame, name: str, run: str, by_date: bool = False) -> DataFrame:
    partition_columns = []
    if name == "fct_funnel":
        rows = rows.sortWithinPartitions(*map(F.asc_nulls_last, _FUNNEL_SORT_COLUMNS))
    elif name == "fct_transactions" and by_date:
        partition_columns = ["transaction_date"]
        rows = rows.hint("rebalance", *partition_columns)
    folder = join_path(run, name)
    rows.write.parquet(folder, partitionBy=partition_columns or None)
    return _read(rows.sparkSession, name, folder)


def _read(spark: SparkSession, name: str, folder: str) -> DataFrame:
    schema = StructType.fromDDL(_SCHEMAS[name])
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
