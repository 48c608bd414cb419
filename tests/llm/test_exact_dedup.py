import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.llm import exact_dedup, queries
from funnelhouse.llm.exact_dedup import StreamingDeduplicator, drop_exact_duplicates
from tests.llm.corpus import SCHEMA, document, make_edge_case_rows, generate_text
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    rows_of,
    run_sql,
    get_sample_dir,
    stop_at_call,
)

REFERENCE_SQL = queries.sql_definition("exact_duplicates")


def land_documents(data_dir, part, rows):
    table_dir = data_dir / "documents.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, StructType.fromDDL(SCHEMA)),
        table_dir / f"part {part}.parquet",
    )
    return str(table_dir)


def test_matches_reference_sql_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), REFERENCE_SQL, data_dir
    )


def test_state_survives_restarts_and_late_duplicate_can_become_canonical(
    spark, tmp_path
):
    def run_dedup():
        return queries.exact_duplicates(spark, str(tmp_path), str(tmp_path / "state"))

    land_documents(
        tmp_path,
        1,
        [*make_edge_case_rows(), *(document(100 + n, "often") for n in range(40))],
    )
    assert_matches_sql(run_dedup(), REFERENCE_SQL, tmp_path)

    land_documents(
        tmp_path,
        2,
        [
            document(200, "of ten"),
            document(0, generate_text(5, 45)),
            document(201, "new"),
        ],
    )
    with stop_at_call(exact_dedup, "mark_complete"):
        pytest.raises(StreamingQueryException, run_dedup)
    run_dedup()

    # Simulate a crash just before Spark commits the batch to the checkpoint.
    commits_dir = tmp_path / "state/checkpoints/groups/commits"
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink()
    land_documents(tmp_path, 3, [document(202, "often"), document(203, "new")])
    assert_matches_sql(run_dedup(), REFERENCE_SQL, tmp_path)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    def hash_by_length(content):
        return F.length(content).cast("string").cast("binary")

    source_dir = land_documents(
        tmp_path, 1, [document(5, "aa"), document(6, "a a"), document(7, "ccc")]
    )
    deduplicator = StreamingDeduplicator(
        spark, source_dir, str(tmp_path / "state"), digest=hash_by_length
    )
    deduplicator.catch_up()
    land_documents(
        tmp_path, 2, [document(1, "b  b"), document(2, "bb"), document(3, "ccc")]
    )
    deduplicator.catch_up()
    actual_df = deduplicator.decisions().select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert rows_of(actual_df) == rows_of(
        run_sql(REFERENCE_SQL, tmp_path).drop(["text_sha256"])
    )


def test_keeps_one_row_per_text_and_preserves_columns(odd_documents, no_documents):
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert [row[0] for row in rows_of(deduped_df)] == [
        None,
        -(2**63),
        2,
        5,
        6,
        7,
        8,
        9,
        9,
        2**63 - 1,
    ]
    assert rows_of(drop_exact_duplicates(no_documents)) == []
