import random
import struct
import zlib
from collections import Counter, defaultdict
from math import ceil

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from funnelhouse.llm import packing, queries
from funnelhouse.llm.packing import SumOfSquaresPacker, pack_pieces, assemble_sequences
from funnelhouse.llm.tokens import (
    TextEncoder,
    tokenize_and_split,
    resolve_tokenizer_path,
)
from tests.llm.corpus import make_edge_case_rows
from tests.support import make_df, rows_of, run_sql, get_sample_dir

WORD_TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER)


def encode_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def generate_reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(str(WORD_TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), encode_token_ids(chunk)


def get_sequence_lengths(packed):
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed.select(["sequence_id", "offset", "length"])
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_cases = [
        *"aZ sÉßÿ×µİΣJ.,!'1\t\n\v\f\r\x1c\x85\xa0́̌😀",
        "'ll",
        "<|endoftext|>",
    ]
    edge_case_texts = strategies.lists(
        strategies.sampled_from(edge_cases), max_size=40
    ).map("".join)
    latin1_texts = strategies.text(strategies.characters(max_codepoint=0xFF))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        strategies.lists(
            edge_case_texts | latin1_texts | strategies.text(), min_size=1, max_size=5
        )
    )
    def assert_token_ids_match(batch):
        expected = [
            encode_token_ids(tokenizer.encode(t, add_special_tokens=False).ids)
            for t in batch
        ]
        assert encoder.encode(pa.array(batch)).to_pylist() == expected

    assert_token_ids_match()


def test_each_placement_minimises_sum_of_squares():
    capacity, rng = 12, random.Random(3)
    lengths = [rng.randint(1, capacity) for _ in range(400)]
    packer, gaps = SumOfSquaresPacker(capacity, sum(lengths)), []

    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    for length in lengths:
        feasible_bins = (i for i, gap in enumerate(gaps) if gap >= length)
        candidates = [
            [*gaps[:i], gaps[i] - length, *gaps[i + 1 :]] for i in feasible_bins
        ]
        if not candidates or len(gaps) < ceil(sum(lengths) / capacity):
            candidates.append([*gaps, capacity - length])
        sequence_id, offset = packer.place(length)
        gaps += [capacity] * (sequence_id == len(gaps))
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_edge_case_documents_round_trip_through_packing(odd_documents):
    packed = pack_pieces(
        tokenize_and_split(odd_documents, WORD_TOKENIZER, 1, 100), pools=3, capacity=100
    )
    manifest = packed.toArrow()
    sequences = dict(rows_of(assemble_sequences(packed).select("sequence_id", "ids")))
    recovered = [
        (*chunk, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *chunk, length, _, sequence_id, offset in rows_of(manifest)
    ]
    assert rows_of(recovered) == rows_of(
        generate_reference_chunks(make_edge_case_rows(), 100)
    )
    assert max(get_sequence_lengths(manifest)) == 100


def test_packing_is_near_optimal_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    packed = queries.packed_sequences(spark, data_dir).toArrow()
    chunks = generate_reference_chunks(
        rows_of(run_sql("FROM documents", data_dir)), 4096
    )
    expected = [(*chunk, zlib.crc32(ids)) for *chunk, ids in chunks]
    assert rows_of(packed.drop(["sequence_id", "offset"])) == rows_of(expected)
    lengths = get_sequence_lengths(packed)
    assert max(lengths) == 4096 and len(lengths) <= ceil(sum(lengths) / 4096) + 1


def test_token_ids_bypass_packer_and_rejoin_original_rows(spark, monkeypatch):
    original_place = packing._place

    def place_narrow_rows(batches, capacity):
        batches = list(batches)
        if any(batch.nbytes > 100 * batch.num_rows for batch in batches):
            raise ValueError("the packer was sent token ids")
        return original_place(batches, capacity)

    monkeypatch.setattr(packing, "_place", place_narrow_rows)
    # Synthetic token IDs distinguish chunks that share a doc_id and length.
    keys = [(doc_id, length) for doc_id in (None, 1, 1, 2) for length in (300, 700)]
    rows = [
        (doc_id, 0, n, encode_token_ids([i] * n), i)
        for i, (doc_id, n) in enumerate(keys)
    ] * 2
    chunks_df = make_df(
        spark, "doc_id long, piece int, length long, ids binary, row_id long", rows
    )
    packed = pack_pieces(chunks_df, pools=1, capacity=1_000).toArrow()
    assert rows_of(packed.drop(["sequence_id", "offset"])) == rows_of(rows)
    assert get_sequence_lengths(packed) == [1_000] * 8


def test_empty_input_returns_no_rows(no_documents):
    assert rows_of(queries.packing_manifest(no_documents)) == []


def test_chunk_exceeding_capacity_raises(spark):
    chunks_df = make_df(spark, "doc_id long, piece int, length long", [(1, 0, 11)])
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(chunks_df, pools=1, capacity=10).collect()
