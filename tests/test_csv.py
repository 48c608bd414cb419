"""Tests for CSV ingestion and export. All malformed and edge-case input is synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from funnelhouse.functions.csv_fields import parse_field, split_fields
from funnelhouse.operators import joins
from funnelhouse.sources.csv_export import (
    IncompleteExportError,
    read_export,
    write_export,
)
from funnelhouse.sources.csv_lines import read_file_lines, read_landed_lines
from funnelhouse.sources.delivery import Delivery
from funnelhouse.sources.feeds import FEEDS, TRANSACTIONS, read_raw_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    at,
    get_final_plan,
    make_df,
    rows_of,
    settings,
)

FIELDS = st.lists(
    st.text(alphabet='a,"\\ \t\u2028🐾', max_size=5), min_size=2, max_size=5
)


@trials(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(FIELDS, min_size=30, max_size=60))
def test_split_and_parse_round_trip_csv_writer_output(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    lines_df = make_df(
        spark, "number int, line string", enumerate(map(to_csv_line, records))
    )
    fields = F.transform(
        split_fields(F.col("line")), lambda field: parse_field(field, StringType())
    )
    assert rows_of(lines_df.select("number", fields)) == list(enumerate(records))


def test_split_fields_handles_very_long_quoted_field(spark):
    lines_df = make_df(spark, "line string", [('1,"' + 'x,""' * 200_000 + '",2',)])
    [(fields,)] = rows_of(lines_df.select(split_fields(F.col("line"))))
    assert list(map(len, fields)) == [1, 800_000, 1]


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            LongType(),
            {"007": 7, "-0": 0, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1},
            ["+1", " 1", "1 ", "1\n", "1.0", "1e3", "١", "9223372036854775808", "-"],
        ),
        (
            DoubleType(),
            {"5": 5.0, "-0.5": -0.5, "12.34": 12.34},
            ["1.", ".5", "1.234", "1,5", "Infinity", "1d", "9223372036854775808.00"],
        ),
        (
            TimestampNTZType(),
            {
                "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
                "2024-03-31 02:30:00.12": at("2024-03-31 02:30:00.120"),
            },
            [
                *("2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60"),
                *(
                    "2024-01-01T00:00:00",
                    "2024-01-01",
                    "2024-1-1 00:00:00",
                    "0000-01-01 00:00:00",
                ),
                *(
                    "2024-01-01 00:00:00.",
                    "2024-01-01 00:00:00.1234567",
                    "2024-01-01 00:00:00Z",
                ),
            ],
        ),
    ],
)
def test_parse_field_accepts_only_valid_formats(spark, data_type, valid, invalid):
    input_df = make_df(spark, "text string", [(text,) for text in (*valid, *invalid)])
    parsed = dict(
        rows_of(input_df.select("text", parse_field(F.col("text"), data_type)))
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_file_layouts_are_broadcast_only_within_row_limit(
    spark, awkward_dir, monkeypatch
):
    lines_df = read_landed_lines(spark, awkward_dir)
    with settings(spark, LARGE_DATA_SETTINGS):
        within_limit_df = Delivery(lines_df).checked()
        monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 1)
        over_limit_df = Delivery(lines_df).checked()
        assert "Exchange hashpartitioning" not in get_final_plan(within_limit_df)
        assert "Broadcast" not in get_final_plan(over_limit_df)
        assert_rows_equal(over_limit_df, within_limit_df)


def test_line_numbers_are_consecutive_across_partitions(spark, tmp_path):
    for feed in FEEDS:
        (tmp_path / f"{feed.name}.csv").write_text(",".join(feed.columns) + "\n")
    card_lines = [
        "card_type,user_id,card_activated_at",
        *(f"Virtual,{n}," for n in range(400)),
        "",
        "x",
    ]
    (tmp_path / "cards.csv").write_bytes("\r\n".join(card_lines).encode("utf-8-sig"))
    (tmp_path / "kyc").mkdir()
    (tmp_path / "kyc" / "late.csv.gz").write_bytes(gzip.compress(b"user_id\n1\n"))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_file_lines(spark, str(tmp_path))
        numbered_df = lines_df.where("feed = 'cards'").select("line_no", "line_text")
        assert rows_of(numbered_df) == list(enumerate(card_lines, start=1))
        delivery = Delivery(lines_df)
        assert rows_of(delivery.raw_tables().cards) == [
            (n, None, "Virtual") for n in range(400)
        ]
        rejected_df = delivery.rejected().select("feed", "line_no", "reason")
        assert rows_of(rejected_df) == [
            ("cards", 403, "field_count"),
            ("kyc", 2, "bad_header"),
        ]


def test_delivery_with_missing_feed_raises(spark, tmp_path):
    (tmp_path / "users.csv").write_text("user_id\n")
    with pytest.raises(FileNotFoundError, match="kyc"):
        read_file_lines(spark, str(tmp_path))


def test_export_round_trips_all_values_except_empty_strings(
    spark, awkward_dir, tmp_path
):
    texts = ["a\nb", "a\r\nb", "\r", " a ", '"', '""', "\\", '\\"', "NULL", "\x00", "#"]
    texts.append("x" * 50_000)
    timestamps = [at("0001-01-01"), at("1582-10-10"), at("2024-03-31 02:30:00.000001")]
    rows = [
        (-(2**63), ts, 1e13 + 0.01, text, text, text)
        for text in texts
        for ts in timestamps
    ]
    transactions_df = make_df(spark, TRANSACTIONS.schema, [*rows, *rows, (None,) * 6])
    raw = read_raw_tables(spark, awkward_dir)._replace(transactions=transactions_df)

    with settings(spark, LARGE_DATA_SETTINGS):
        write_export(raw, str(tmp_path))
        for (feed, source_df), loaded_df in zip(
            raw.by_feed(), read_export(spark, str(tmp_path))
        ):
            assert rows_of(loaded_df) == rows_of(
                source_df.select(*feed.columns).replace("", None)
            )


def test_export_passes_delivery_validation(spark, awkward_dir, tmp_path):
    raw = read_raw_tables(spark, awkward_dir)
    single_line_tables = type(raw)(*(df.replace("a\r\nb", "ab") for df in raw))
    write_export(single_line_tables, str(tmp_path))
    validated_df = Delivery(read_file_lines(spark, str(tmp_path))).checked()
    assert rows_of(validated_df.groupBy("reason").count()) == [
        (None, sum(df.count() for df in raw))
    ]


def test_read_export_rejects_missing_or_partially_overwritten_export(
    spark, awkward_dir, tmp_path
):
    raw = read_raw_tables(spark, awkward_dir)
    with pytest.raises(IncompleteExportError):
        read_export(spark, str(tmp_path))
    write_export(raw, str(tmp_path))
    with pytest.raises(Exception, match="card_type"):
        write_export(raw._replace(cards=raw.cards.drop("card_type")), str(tmp_path))
    with pytest.raises(IncompleteExportError):
        read_export(spark, str(tmp_path))
