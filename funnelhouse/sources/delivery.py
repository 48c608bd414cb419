"""Parse and validate an external CSV delivery, line by line.

A delivery is a table of unparsed lines: ``file_id``, ``line_no``, ``feed`` and ``line_text``.
Line 1 of each file is its header. Columns are matched by exact header name in any order, and extra
columns are ignored. Fields cannot span lines. An invalid line or file never blocks the others: each
non-empty data line is either accepted or rejected with the first of these reasons that applies.

``bad_header``
    The feed is unknown, or the header is missing or does not name each column exactly once.
``field_count``
    The line has more or fewer fields than its header.
``bad_value``
    An ID, amount, step number or timestamp cannot be parsed as its declared type.
``missing_step_order``
    A funnel event has no step number.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from funnelhouse.functions.columns import explode_rows, present
from funnelhouse.functions.csv_fields import null_if_missing, parse_field, split_fields
from funnelhouse.operators.joins import make_lookup_join
from funnelhouse.sources.feeds import FEEDS, FUNNEL_EVENTS, Feed, RawTables
from funnelhouse.sources.scratch import materialize

REJECTION_REASONS = ("bad_header", "field_count", "bad_value", "missing_step_order")
BAD_HEADER, FIELD_COUNT, BAD_VALUE, MISSING_STEP_ORDER = REJECTION_REASONS

_LINEAGE_COLUMNS = ("file_id", "line_no", "feed")


class Delivery:
    """Parses and validates a delivery's lines against the headers of their files.

    Headers are read on construction. Each result then takes one pass over the lines, without a
    shuffle unless there are too many files to broadcast their layouts.
    """

    def __init__(self, lines: DataFrame):
        self._data = lines.where((F.col("line_no") > 1) & (F.col("line_text") != ""))
        layouts_df = materialize(
            _build_file_layouts(lines.where(F.col("line_no") == 1))
        )
        self._with_layout = make_lookup_join(layouts_df, ["file_id"])

    def checked(self) -> DataFrame:
        """Return every non-empty data line with ``reason`` and ``bad_column`` (null if valid)."""
        return self._check(self._data, FEEDS).select(
            *_LINEAGE_COLUMNS, "line_text", "reason", "bad_column"
        )

    def rejected(self) -> DataFrame:
        """Return the lines from :meth:`checked` that failed validation."""
        return self.checked().where(present("reason"))

    def accepted(self) -> DataFrame:
        """Return the valid, typed rows of all feeds with lineage. Columns a feed lacks are null."""
        sources = defaultdict(list)
        for feed in FEEDS:
            for slot, field in _assign_slots(feed).items():
                sources[field.name].append(F.when(_matches_feed(feed), F.col(slot)))
        columns = (F.coalesce(*exprs).alias(name) for name, exprs in sources.items())
        return (
            self._check(self._data, FEEDS)
            .where(~present("reason"))
            .select(*_LINEAGE_COLUMNS, *columns)
        )

    def raw_tables(self) -> RawTables:
        """Return the valid, typed rows of each feed. Duplicates are preserved."""

        def get_valid_rows(feed: Feed) -> DataFrame:
            valid_df = self._check(self._data.where(_matches_feed(feed)), [feed]).where(
                ~present("reason")
            )
            return valid_df.select(*_assign_slots(feed)).toDF(*feed.columns)

        return RawTables(*map(get_valid_rows, FEEDS))

    def _check(self, lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        return _parse_and_validate_lines(self._with_layout(lines), feeds)


def _matches_feed(feed: Feed) -> Column:
    return F.col("feed") == feed.name


def _assign_slots(*feeds: Feed) -> dict[str, StructField]:
    """Return the feeds' fields keyed by slot, a temporary column name such as ``long_1``.

    Slots are numbered per type and shared across feeds, so parsing mixed lines needs expressions
    for 8 columns instead of 18.
    """
    slots = {}
    for feed in feeds:
        type_counts = Counter()
        for field in feed.schema:
            type_name = field.dataType.typeName()
            type_counts[type_name] += 1
            slots[f"{type_name}_{type_counts[type_name]}"] = field
    return slots


def _build_file_layouts(headers: DataFrame) -> DataFrame:
    """Return the field count and each slot's field index for every file with a valid header."""
    names = F.col("names")

    def appears_once(column: Column) -> Column:
        return F.size(names) - F.size(F.array_remove(names, column)) == 1

    def get_field_index(slot: str) -> Column:
        column = _build_feed_case_expr(
            FEEDS, lambda feed: _get_slot_column_name(slot, feed)
        )
        return (F.array_position(names, column).cast("int") - 1).alias(f"{slot}_index")

    return (
        headers.withColumn("names", split_fields(F.col("line_text")))
        .where(
            F.forall(
                _build_feed_case_expr(FEEDS, lambda feed: feed.columns), appears_once
            )
        )
        .select(
            "file_id",
            F.size(names).alias("width"),
            *map(get_field_index, _assign_slots(*FEEDS)),
        )
    )


def _get_slot_column_name(slot: str, feed: Feed) -> str | None:
    field = _assign_slots(feed).get(slot)
    return None if field is None else field.name


def _build_feed_case_expr(
    feeds: Sequence[Feed], value_fn: Callable[[Feed], object]
) -> Column:
    """Build an expression for ``value_fn`` of each line's feed, or null for an unknown feed."""
    return F.coalesce(
        *(F.when(_matches_feed(feed), F.lit(value_fn(feed))) for feed in feeds)
    )


def _parse_and_validate_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse lines already joined to their file layout into slots, and add any rejection reason."""
    slots = _assign_slots(*feeds)
    text_cols = {slot: F.col(f"{slot}_text") for slot in slots}
    raw_fields = {
        f"{slot}_text": F.get("fields", F.col(f"{slot}_index")) for slot in slots
    }
    parsed_df = (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(raw_fields)
        .withColumns({name: null_if_missing(F.col(name)) for name in raw_fields})
        .withColumns(
            {slot: parse_field(text_cols[slot], slots[slot].dataType) for slot in slots}
        )
    )

    parse_failed = {
        slot: text_cols[slot].isNotNull() & ~present(slot) for slot in slots
    }

    def find_first_bad_column(feed: Feed) -> Column:
        failures = (
            F.when(parse_failed[slot], field.name)
            for slot, field in _assign_slots(feed).items()
            if field.dataType != StringType()
        )
        return F.coalesce(*failures)

    field_count_matches = F.size("fields") == F.col("width")
    reason = (
        F.when(~present("width"), BAD_HEADER)
        .when(~field_count_matches, FIELD_COUNT)
        .when(present("bad_column"), BAD_VALUE)
    )
    if FUNNEL_EVENTS in feeds:
        step_slot = next(
            slot
            for slot in slots
            if _get_slot_column_name(slot, FUNNEL_EVENTS) == "step_order"
        )
        reason = reason.when(
            _matches_feed(FUNNEL_EVENTS) & ~present(step_slot), MISSING_STEP_ORDER
        )
    parsed_df = parsed_df.withColumn(
        "bad_column",
        F.when(
            field_count_matches, _build_feed_case_expr(feeds, find_first_bad_column)
        ),
    )
    # Emit the reason from a generator so it is evaluated once. With a plain column, predicate
    # pushdown would inline its expression into filters and split the line again for each field.
    exploded_reason = explode_rows([{"reason": reason}])
    return parsed_df.select(
        *_LINEAGE_COLUMNS, "line_text", *slots, "bad_column", exploded_reason
    )
