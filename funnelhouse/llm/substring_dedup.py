"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams, so identical windows have the same
minimiser. Consecutive windows usually share a minimiser, and each such run is shuffled to the
minimiser's bucket as one packed string. Within a bucket, windows are unpacked, sorted and counted
by their actual words.

Three optimisations reduce shuffle size and skew. Minimisers are counted first, and a run whose
minimiser occurs nowhere else is not shuffled. Identical runs are combined map-side, and buckets
emit only unique windows, so the occurrences of a common passage are never enumerated. Finally, the
windows of a hot minimiser are bucketed individually.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from funnelhouse.llm.tasks import map_rows
from funnelhouse.llm.texts import encode_utf8
from funnelhouse.operators.joins import salted_join
from funnelhouse.sources.scratch import stage

# Source of a packed string: its document's two key columns and the offset of its first window.
_Origin = tuple[int, int, int] | tuple[None, None, None]

_KEY = ["id_key", "text_key"]
_MULTIPLE_ORIGINS = (None, None, None)
_MERGE_BATCH_SIZE = 100_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    minimiser_words: int = 8,
    bucket_runs: int = 10_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within one document, and duplicates are detected
    on the original input. For each row, returns ``doc_id``, ``n_words``, ``n_removed``, ``text``
    (the remaining words joined by single spaces) and ``removed`` (spans of word offsets, end
    exclusive). ``minimiser_words`` and ``bucket_runs``, the maximum number of runs sorted in one
    bucket, affect only performance.

    Words are compared without normalisation. A null text is treated as empty, and no words are
    removed from a text shorter than the window. Duplicate rows count as repeats of each other. Ids
    may be null or non-unique.
    """
    if min(window, minimiser_words) < 1:
        raise ValueError("a window and its minimiser need at least one word")
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64(encode_utf8("text")).alias("text_key"),
        F.col("doc_id").isNotNull().alias("has_id"),
        encode_utf8("text").alias("text"),
    )
    find_runs = partial(_find_runs, window=window, gram=min(minimiser_words, window))
    runs = map_rows(
        texts.drop("has_id"),
        find_runs,
        "id_key long, text_key long, start array<int>, stop array<int>, bucket array<long>",
    )
    runs = stage(
        runs.select(*_KEY, F.inline(F.arrays_zip("start", "stop", "bucket"))), "runs"
    )

    bucket_counts = (
        runs.groupBy("bucket").agg(F.count("*").alias("runs")).where("runs > 1")
    )
    run = F.array(
        "start", "stop", F.when(F.col("runs") <= bucket_runs, F.col("bucket"))
    )
    candidate_runs = salted_join(runs, bucket_counts, ["bucket"])
    candidate_runs = candidate_runs.groupBy(_KEY).agg(F.collect_set(run).alias("runs"))
    # Both later steps read every column of this join, so that Spark shuffles the texts only once.
    texts_with_runs = texts.join(candidate_runs, _KEY, "left")

    packed = map_rows(
        texts_with_runs.where(F.col("runs").isNotNull()),
        partial(_pack_runs, window=window),
        "bucket long, words binary, id_key long, text_key long, start int",
    )
    unique = map_rows(
        packed.repartition("bucket").sortWithinPartitions("bucket"),
        partial(_find_unique_windows, window=window),
        "id_key long, text_key long, starts array<int>",
    )
    unique_starts = unique.groupBy(_KEY).agg(
        F.flatten(F.collect_list("starts")).alias("unique")
    )
    return map_rows(
        texts_with_runs.join(unique_starts, _KEY, "left"),
        partial(_remove_duplicate_spans, window=window),
        "doc_id long, n_words long, n_removed long, text binary,"
        "removed array<struct<start: long, stop: long>>",
    ).withColumn("text", F.col("text").cast("string"))


def minimiser_runs(
    words: list[bytes], window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and minimiser of each run of windows.

    The windows of a run share the same leftmost minimum n-gram. It lies at a different offset in
    each of them, so no two windows in a run are identical.
    """
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    gram_hashes = hashes[: len(words) - gram + 1]
    for shift in range(1, gram):
        gram_hashes = (
            gram_hashes * _HASH_MULTIPLIER + hashes[shift : shift + len(gram_hashes)]
        )

    minimisers, covered = gram_hashes, 1
    while step := min(covered, window - gram + 1 - covered):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        covered = covered + step

    is_run_end = gram_hashes[: len(minimisers)] == minimisers
    is_run_end[:-1] |= minimisers[1:] != minimisers[:-1]
    is_run_end[-1] = True
    stops = np.flatnonzero(is_run_end).astype(np.int32) + 1
    starts = np.concatenate([np.zeros(1, np.int32), stops[:-1]])
    return starts, stops, minimisers[starts].view(np.int64)


def _find_runs(rows: Iterator[tuple], window: int, gram: int) -> Iterator[tuple]:
    for id_key, text_key, text in rows:
        if len(words := text.split()) >= window:
            yield id_key, text_key, *minimiser_runs(words, window, gram)


def _slice_windows(packed: bytes, window: int) -> list[bytes]:
    bounds = [0, *accumulate(len(word) + 1 for word in packed.split())]
    return [
        packed[start : stop - 1]
        for start, stop in zip(bounds, bounds[window:], strict=False)
    ]


def _record_origin(origins: dict, key: object, origin: _Origin) -> None:
    origins[key] = _MULTIPLE_ORIGINS if key in origins else origin


def _pack_runs(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    buffer: dict[tuple[int | None, bytes], _Origin] = {}
    for id_key, text_key, _, text, runs in rows:
        words = text.split()
        for start, stop, bucket in runs:
            packed = b" ".join(words[start : stop + window - 1])
            _record_origin(buffer, (bucket, packed), (id_key, text_key, start))
        if len(buffer) >= _MERGE_BATCH_SIZE:
            yield from _emit_shuffle_rows(buffer, window)
            buffer = {}
    yield from _emit_shuffle_rows(buffer, window)


def _emit_shuffle_rows(
    runs: dict[tuple[int | None, bytes], _Origin], window: int
) -> Iterator[tuple]:
    """Yield rows to shuffle, splitting runs with a hot minimiser (null bucket) into windows."""
    single_windows: dict[tuple[int | None, bytes], _Origin] = {}
    for (bucket, packed), (id_key, text_key, start) in runs.items():
        if bucket is not None:
            yield bucket, packed, id_key, text_key, start
            continue
        for offset, words in enumerate(_slice_windows(packed, window)):
            origin = (
                _MULTIPLE_ORIGINS
                if start is None
                else (id_key, text_key, start + offset)
            )
            _record_origin(
                single_windows, (xxh3_64_intdigest(words) >> 1, words), origin
            )
        if len(single_windows) >= _MERGE_BATCH_SIZE:
            yield from _emit_shuffle_rows(single_windows, window)
            single_windows = {}
    if single_windows:
        yield from _emit_shuffle_rows(single_windows, window)


def _find_unique_windows(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        origins: dict[bytes, _Origin] = {}
        for row in bucket_rows:
            _record_origin(origins, row[1], row[2:])
        if all(origin == _MULTIPLE_ORIGINS for origin in origins.values()):
            continue
        unpacked = [_slice_windows(packed, window) for packed in origins]
        ordered = sorted(words for windows in unpacked for words in windows)
        repeated = {a for a, b in zip(ordered, ordered[1:], strict=False) if a == b}
        for (id_key, text_key, start), windows in zip(
            origins.values(), unpacked, strict=True
        ):
            if start is None:
                continue
            if starts := [
                pos for pos, words in enumerate(windows, start) if words not in repeated
            ]:
                yield id_key, text_key, starts


def _remove_duplicate_spans(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    for id_key, _, has_id, text, runs, unique_starts in rows:
        words = text.split()
        spans = (
            _find_duplicate_spans(len(words), runs, unique_starts or [], window)
            if runs
            else []
        )
        kept_words, position = [], 0
        for start, stop in spans:
            kept_words += words[position:start]
            position = stop
        kept_words += words[position:]
        doc_id = id_key if has_id else None
        yield doc_id, len(words), len(words) - len(kept_words), b" ".join(
            kept_words
        ), spans


def _find_duplicate_spans(
    n_words: int, runs: list[list[int]], unique_starts: list[int], window: int
) -> list[tuple[int, int]]:
    is_repeated = np.zeros(n_words, bool)
    for start, stop, _ in runs:
        is_repeated[start:stop] = True
    is_repeated[unique_starts] = False
    starts = np.flatnonzero(is_repeated)
    if not starts.size:
        return []
    start_groups = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(group[0]), int(group[-1]) + window) for group in start_groups]
