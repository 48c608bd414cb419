"""Generate small, deliberately dirty landed tables for tests. All values are synthetic.

Values are drawn from short lists, so ties, duplicates and exact boundary values are common. The
data is skewed: one user accounts for about a third of every activity feed.
"""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from funnelhouse import domain
from funnelhouse.sources.feeds import ASSIGNMENTS_SCHEMA, FEEDS, Feed
from tests.support import make_arrow_table, at

HOT_USER_ID = 2**40
USER_IDS = [HOT_USER_ID, -7, 0, *range(1, 60)]

LINES_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("line_no", "long")
    .add("feed", "string")
    .add("line_text", "string")
)

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "de",
    "DE\xa0",
    'a "b", c\\',
    "é",
    "e\u0301",
    "～",
    "🐾",
    "a\r\nb",
]
# Near a European DST transition, a launch date, a midweek year boundary and the load start dates.
_BASE_TIMESTAMPS = [
    "2024-03-31 01:30",
    "2024-06-30 23:30",
    "2024-12-30 00:00",
    "2025-02-28 12:00",
]
_OFFSETS = [
    *(timedelta(minutes=minutes) for minutes in (-45, 0, 0, 1, 30, 31, 60, 95)),
    *(timedelta(hours=hours) for hours in (5, 24, 72, 73, 168, 169, 720, 721)),
    timedelta(minutes=30, microseconds=1),
]
_LOAD_DAYS = [date(2025, 2, 28), date(2025, 3, 1), date(2025, 3, 15), date(2025, 3, 16)]
_BAD_FIELDS = [
    *(
        "1.0",
        "+1",
        " 1",
        "1e3",
        "١",
        "9223372036854775808",
        "-",
        '"1,5"',
        "1.234",
        ".5",
        "null",
    ),
    *(
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ),
    *(
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00.1234567",
        "N/A",
        '""',
        '"NULL"',
        "007",
    ),
]


class _RandomDataGenerator(random.Random):
    def code(self, valid_codes: tuple[str, ...]) -> str | None:
        return self.choice(valid_codes if self.random() < 0.85 else _EDGE_CASE_STRINGS)

    def user(self) -> int | None:
        return self.choices(
            [HOT_USER_ID, self.choice(USER_IDS), None, 999], [33, 59, 5, 3]
        )[0]

    def time(self, user_id: int | None) -> datetime | None:
        if self.random() < 0.06:
            return None
        use_random_base = user_id in (None, HOT_USER_ID) or self.random() < 0.15
        base_time = (
            self.choice(_BASE_TIMESTAMPS)
            if use_random_base
            else _BASE_TIMESTAMPS[user_id % len(_BASE_TIMESTAMPS)]
        )
        return at(base_time) + self.choice(_OFFSETS)

    def amount(self) -> float | None:
        if self.random() < 0.7:
            return self.randrange(9000) / 100
        return self.choice([None, 0.0, 0.1, 0.2, -12.5, 12345678.9])

    def row(self, feed: str, user_id: int | None) -> tuple:
        timestamp = self.time(user_id)
        match feed:
            case "users":
                channel = self.code(("Organic", "Social"))
                return (
                    user_id,
                    timestamp,
                    self.code(("DE", "FR")),
                    self.code(domain.DEVICES),
                    channel,
                )
            case "kyc":
                status = self.code((domain.APPROVED, *domain.KYC_STATUSES))
                return user_id, timestamp, self.time(user_id), status
            case "cards":
                return user_id, timestamp, self.code(domain.CARD_TYPES)
            case "transactions":
                codes = domain.MAIN_CATEGORIES, ("DE", "FR"), domain.TRANSACTION_TYPES
                return user_id, timestamp, self.amount(), *map(self.code, codes)
            case _:
                return (
                    user_id,
                    self.randrange(7),
                    self.code(domain.STEP_NAMES),
                    timestamp,
                )

    def landed(self, row: tuple) -> tuple:
        timestamp = next((value for value in row if isinstance(value, datetime)), None)
        if timestamp is None or self.random() < 0.4:
            return *row, self.choice(_LOAD_DAYS)
        return *row, timestamp.date() + timedelta(self.randrange(5))

    def activity(self, feed: str, count: int) -> list[tuple]:
        rows = [self.row(feed, self.user()) for _ in range(count)]
        return rows + self.choices(rows, k=count // 8)

    def csv_file(self, feed: Feed, header: list[str]) -> list[str]:
        lines = [",".join(header)]
        for row in self.activity(feed.name, 24):
            values = dict(zip(feed.columns, map(_format_csv_field, row), strict=True))
            fields = [values.get(name.strip('"'), '"x,y"') for name in header]
            if self.random() < 0.25:
                fields[self.randrange(len(fields))] = self.choice(_BAD_FIELDS)
            variants = [fields, fields[:-1], [*fields, ""], [], header]
            lines.append(",".join(self.choices(variants, [30, 1, 1, 1, 1])[0]))
        return lines


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value).replace("\r\n", "\t")
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def _generate_csv_lines(rng: _RandomDataGenerator) -> list[tuple]:
    files = [
        ("refunds", 1, ["user_id", "1"]),
        ("cards", 2, ["1,2024-01-01 00:00:00,Virtual"]),
    ]
    for feed in FEEDS:
        names = feed.columns
        quoted_with_extra = ["note", *(f'"{name}"' for name in names), "note"]
        for header in (
            names,
            names[::-1],
            quoted_with_extra,
            names[1:],
            [*names, names[0]],
        ):
            files.append((feed.name, 1, rng.csv_file(feed, header)))
    return [
        (file_id, line_no, feed_name, text)
        for file_id, (feed_name, first_line_no, lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=first_line_no)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    """Generate all landed tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    row_counts = {"kyc": 150, "cards": 80, "transactions": 220, "funnel_events": 700}
    tables = {}
    for feed in FEEDS:
        if feed.name == "users":
            rows = [rng.row("users", user_id) for user_id in USER_IDS]
        else:
            rows = rng.activity(feed.name, row_counts[feed.name])
        tables[feed.table] = make_arrow_table(map(rng.landed, rows), feed.landed_schema)

    experiment_arms = {
        "copy": ("control", "treatment"),
        "no_control": ("treatment", "treatment_b"),
    }
    assignments = [
        (user_id, experiment, rng.code(arms), rng.time(user_id))
        for experiment, arms in experiment_arms.items()
        for user_id in [rng.user() for _ in range(90)]
    ]
    tables["experiment_assignments"] = make_arrow_table(assignments, ASSIGNMENTS_SCHEMA)
    tables["csv_lines"] = make_arrow_table(_generate_csv_lines(rng), LINES_SCHEMA)
    return tables


def land_tables(tables: Mapping[str, pa.Table], data_dir: Path, part: int = 0) -> str:
    """Atomically add one Parquet part file to each table under ``data_dir``."""
    for name, table in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"part-{part}.parquet")
    return str(data_dir)
