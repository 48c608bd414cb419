"""Document tokenisation using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelhouse.llm.texts import coalesce_empty

ID_BYTES = 4

_TEXT_BYTES_PER_BATCH = 8 << 20
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 40

# Preprocessing steps in word-level BPE files: lowercase, drop whitespace and split into words.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin letters and trailing punctuation, which the steps above only lowercase and split apart.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder) / name


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str | Path, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenise each row, append ``eos_id``, and split it into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed as
    little-endian uint32). A null or empty text yields only the EOS token. Duplicate rows and rows
    with a null id are tokenised like any other. The tokenizer file is read on the driver and
    serialised with the UDF.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer_json)
        for texts in batches:
            yield pa.concat_arrays(
                [encoder.encode(chunk) for chunk in _batch_by_bytes(texts)]
            )

    ids = F.concat(
        encode(F.make_valid_utf8(coalesce_empty("text"))),
        F.lit(_pack_token_ids([eos_id])),
    )
    piece_bytes = ID_BYTES * max_tokens
    last_piece = F.floor((F.length("ids") - 1) / piece_bytes).cast("int")
    return (
        documents.select("doc_id", ids.alias("ids"))
        .withColumn("piece", F.explode_outer(F.sequence(F.lit(0), last_piece)))
        .withColumn(
            "ids", F.substring("ids", F.col("piece") * piece_bytes + 1, piece_bytes)
        )
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * max_tokens).alias("start"),
            (F.length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


class TextEncoder:
    """Per-task encoder that produces the same ids as ``tokenizers``, without adding special tokens.

    If the tokenizer uses whitespace only as a word delimiter, each distinct word is encoded once
    and cached, which is many times faster than encoding full texts. Other tokenizers fall back to
    full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if not self._by_word:
            return pa.array(
                [self._in_full(text.as_py()) for text in texts], pa.binary()
            )
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        # Arrow's pool would otherwise retain the memory allocated for word lists in earlier calls.
        pa.default_memory_pool().release_unused()
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._word, distinct_words)), pa.binary()).take(
            encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _word(self, word: str) -> bytes:
        if (ids := self._known.get(word)) is not None:
            return ids
        if not (plain_match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            ids = self._in_full(word)
        elif (letters := plain_match[1].lower()) != word:
            return self._word(letters) + self._word(plain_match[2])
        else:
            symbols = word if word.isascii() else _to_byte_symbols(word)
            ids = _pack_token_ids([token.id for token in self._merge(symbols)])
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids

    def _in_full(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


def _supports_per_word_encoding(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens)
    )


def _to_byte_symbols(word: str) -> str:
    return word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _batch_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_PER_BATCH
    _, starts, counts = np.unique(batch_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts, counts)
