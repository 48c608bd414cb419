"""Test full and incremental warehouse builds: stored output, idempotency and crash recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelhouse.catalog import all_queries, sql_definition
from funnelhouse.plans import daily, refresh
from funnelhouse.plans.dashboard import CHARTS, publish_dashboard, read_dashboard
from funnelhouse.sources import runs, versioned
from funnelhouse.sources.csv_lines import LINES_SCHEMA
from funnelhouse.sources.delivery import Delivery
from funnelhouse.sources.feeds import (
    FUNNEL_EVENTS,
    TRANSACTIONS,
    USERS,
    read_raw_tables,
)
from funnelhouse.warehouse import incremental, models, queries, store
from tests.awkward_data import generate_edge_case_tables, land_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    rows_of,
    run_sql,
    get_sample_dir,
    stop_at_call,
    get_peak_execution_memory,
)


@pytest.fixture
def raw(spark, awkward_dir):
    return read_raw_tables(spark, awkward_dir)


def assert_warehouse_matches_sql(warehouse, data_dir):
    for name, df in warehouse.by_name().items():
        assert_matches_sql(df, sql_definition(name), data_dir)


def get_data_file_mtimes(root: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in root.rglob("part-*")}


def test_funnel_files_are_sorted_with_nulls_last(raw, tmp_path):
    store.write_table(
        models.fct_funnel(raw.funnel_events.repartition(3)), "fct_funnel", tmp_path
    )
    assert len(get_data_file_mtimes(tmp_path)) == 3
    for file in get_data_file_mtimes(tmp_path):
        rows = pq.read_table(
            file, columns=["user_id", "step_order", "event_time"]
        ).to_pylist()
        sort_keys = [[(value is None, value) for value in row.values()] for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_null_step_order_fails_build_and_leaves_table_unchanged(spark, raw, tmp_path):
    def assert_invalid_build_fails():
        invalid_df = make_df(
            spark, FUNNEL_EVENTS.schema, [(1, None, "VIEWED_SIGNUP", None)]
        )
        with pytest.raises(Exception, match="has no step_order"):
            store.write_table(models.fct_funnel(invalid_df), "fct_funnel", tmp_path)

    assert_invalid_build_fails()
    with pytest.raises(runs.IncompleteTableError):
        store.read_table(spark, "fct_funnel", tmp_path)

    valid_df = models.fct_funnel(raw.funnel_events)
    store.write_table(valid_df, "fct_funnel", tmp_path)
    assert_invalid_build_fails()
    assert_rows_equal(store.read_table(spark, "fct_funnel", tmp_path), valid_df)


def test_refresh_handles_maximum_valid_amount(spark, tmp_path):
    # Synthetic CSV lines; the amount is the largest that the CSV grammar allows.
    lines = [
        (1, 1, "users", ",".join(USERS.columns)),
        (1, 2, "users", "1,,,,"),
        (2, 1, "transactions", ",".join(TRANSACTIONS.columns)),
        (2, 2, "transactions", f"1,,{2**63 - 1}.99,,,"),
    ]
    warehouse = refresh.refresh_warehouse(
        Delivery(make_df(spark, LINES_SCHEMA, lines)), tmp_path
    )
    totals_df = refresh.control_totals(warehouse).select("table_name", "amount_eur")
    assert rows_of(totals_df) == [("dim_users", 2.0**63), ("fct_transactions", 2.0**63)]


def test_reregistering_warehouse_replaces_views(spark, raw, empty_dir):
    store.register_warehouse(models.build_warehouse(read_raw_tables(spark, empty_dir)))
    store.register_warehouse(models.build_warehouse(raw))
    assert spark.sql("SELECT count(*) FROM dim_users").first()[0] == raw.users.count()


def test_dashboard_publishes_each_report_in_full(spark, raw, awkward_dir, tmp_path):
    store.rebuild_warehouse(raw, tmp_path / "warehouse")
    for _ in range(2):
        reports = publish_dashboard(spark, tmp_path / "warehouse", tmp_path / "reports")
    assert list(reports) == list(CHARTS)
    for name, report_df in reports.items():
        assert_matches_sql(report_df, sql_definition(name), awkward_dir)


def test_dashboard_handles_extreme_amounts_and_interrupted_publish(
    spark, raw, tmp_path
):
    extreme_raw = raw._replace(
        transactions=raw.transactions.withColumn("amount_eur", F.lit(1e17))
    )
    output_dirs = tmp_path / "warehouse", tmp_path / "reports"
    store.rebuild_warehouse(extreme_raw, output_dirs[0])
    publish_dashboard(spark, *output_dirs)

    store.rebuild_warehouse(raw, output_dirs[0])
    with stop_at_call(runs, "mark_complete"), pytest.raises(SimulatedCrash):
        publish_dashboard(spark, *output_dirs)
    box_stats_df = read_dashboard(spark, output_dirs[1])["category_amount_box"]
    assert rows_of(box_stats_df.select("median").distinct()) == [(1e17,)]


def test_standardization_applies_mapping_and_is_idempotent(
    spark, raw, awkward_dir, tmp_path
):
    mapping_df = all_queries()["standardize_raw_codes"](
        spark, awkward_dir, str(tmp_path)
    )
    mapping = {
        (row.column_name, row.raw_value): row.clean_value
        for row in mapping_df.collect()
    }
    [run_dir] = tmp_path.iterdir()
    for raw_df, clean_df in zip(raw, read_raw_tables(spark, run_dir), strict=True):
        cells = (row.asDict().items() for row in raw_df.collect())
        assert_rows_equal(
            clean_df, [[mapping.get(cell, cell[1]) for cell in row] for row in cells]
        )
    second_pass = run_sql(sql_definition("standardize_raw_codes"), run_dir)
    assert second_pass["raw_value"].equals(second_pass["clean_value"])


@pytest.fixture(scope="module")
def exported_dir(tmp_path_factory):
    """Write the edge-case tables with empty strings as nulls, matching a CSV round trip."""

    def nullify_empty_strings(table):
        rows = [
            {column: None if value == "" else value for column, value in row.items()}
            for row in table.to_pylist()
        ]
        return pa.Table.from_pylist(rows, table.schema)

    tables = {
        name: nullify_empty_strings(table)
        for name, table in generate_edge_case_tables(seed=1).items()
    }
    return land_tables(tables, tmp_path_factory.mktemp("exported"))


def run_daily_refresh(raw, root):
    return daily.daily_refresh(
        raw, root / "csv", root / "warehouse", retry_delay=timedelta(0)
    )


@pytest.mark.parametrize(
    "name", ["quarantine_csv_lines", "refresh_warehouse", "export_raw_csv"]
)
def test_rerun_replaces_previous_output(spark, awkward_dir, tmp_path, name):
    query = all_queries()[name]
    query(spark, get_sample_dir("sf0.001"), str(tmp_path))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), sql_definition(name), awkward_dir
    )


@pytest.mark.parametrize(
    ("name", "module"),
    [
        ("merge_dim_users", versioned),
        ("upsert_first_step_events", versioned),
        ("append_late_transactions", incremental),
    ],
)
def test_incremental_loads_resume_after_crash_and_are_idempotent(
    spark, awkward_dir, tmp_path, name, module
):
    def run_query():
        return all_queries()[name](spark, awkward_dir, str(tmp_path))

    with stop_at_call(module, "mark_complete", number=3), pytest.raises(SimulatedCrash):
        run_query()
    assert_matches_sql(run_query(), sql_definition(name), awkward_dir)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert_matches_sql(run_query(), sql_definition(name), awkward_dir)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "name",
    [
        "merge_dim_users",
        "upsert_first_step_events",
        "append_late_transactions",
        "approx_active_users",
    ],
)
def test_files_landed_between_runs_are_counted_exactly_once(
    spark, awkward_dir, tmp_path, name
):
    query = all_queries()[name]
    tables = generate_edge_case_tables(seed=1)
    for part in (0, 1):
        batch = {table_name: table[part::2] for table_name, table in tables.items()}
        df = query(
            spark, land_tables(batch, tmp_path / "landed", part), str(tmp_path / "job")
        )
    if name == "append_late_transactions":
        assert df.agg(F.min("first_load"), F.max("last_load")).first() == (1, 4)
    load_columns = "first_load", "last_load"
    assert_rows_equal(
        df.drop(*load_columns), query(spark, awkward_dir).drop(*load_columns)
    )


def test_file_modified_after_load_raises_error(spark, tmp_path):
    transactions = generate_edge_case_tables(seed=1)[TRANSACTIONS.table]
    data_dir = land_tables({TRANSACTIONS.table: transactions[:5]}, tmp_path / "landed")
    queries.append_late_transactions(spark, data_dir, str(tmp_path / "job"))
    land_tables({TRANSACTIONS.table: transactions}, tmp_path / "landed")
    with pytest.raises(ValueError, match="has changed"):
        queries.append_late_transactions(spark, data_dir, str(tmp_path / "job"))


def test_merge_keeps_early_arriving_activity_and_writes_only_affected_users(
    spark, raw, tmp_path
):
    dimension = incremental.UserDimension(spark, str(tmp_path))
    users, *activity = raw[:4]
    empty_activity = [df.limit(0) for df in activity]

    dimension.merge(1, users.limit(0), *activity)
    assert dimension.read().isEmpty()
    dimension.merge(2, users.where("user_id <> 5"), *empty_activity)
    dimension.merge(3, users.where("user_id = 5"), *empty_activity)

    assert rows_of(dimension.table.written_in(3).select("user_id")) == [(5,)]
    assert_rows_equal(
        dimension.read().drop("last_load_date"), models.dim_users(users, *activity)
    )


def test_append_does_not_buffer_rows_or_change_spark_conf(spark, raw, tmp_path):
    ledger = incremental.TransactionLedger(spark, str(tmp_path))
    conf_before = spark.conf.getAll
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "append")
    try:
        ledger.append(1, raw.transactions)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert get_peak_execution_memory(spark, "append") == 0
    assert spark.conf.getAll == conf_before
    stored_df = ledger.read().drop("transaction_month", "load_number")
    assert_rows_equal(stored_df, models.fct_transactions(raw.transactions, "load_date"))


def test_append_preserves_existing_files_and_hides_uncommitted_load(
    spark, raw, tmp_path
):
    ledger = incremental.TransactionLedger(spark, str(tmp_path))
    first_load_df, second_load_df, _ = (
        load.of(raw.transactions) for load in queries.LOADS
    )
    ledger.append(1, first_load_df)
    mtimes_before = get_data_file_mtimes(tmp_path)

    with stop_at_call(incremental, "mark_complete"), pytest.raises(SimulatedCrash):
        ledger.append(2, second_load_df)
    assert ledger.read().count() == first_load_df.count()

    ledger.append(2, second_load_df)
    assert ledger.read().count() == first_load_df.count() + second_load_df.count()
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
