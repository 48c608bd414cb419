"""Licence detection using an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. A block matches a template if it contains a given fraction of the
template's distinct tokens. Tokens are ordered by corpus frequency, rarest first. Prefix, length and
positional filters (Xiao et al., 2008) then prune nearly all pairs with no false negatives. The
templates are sent to every task, so no text is shuffled.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.license_templates import PHRASES, TEMPLATES
from funnelhouse.llm.tasks import map_rows

Token = tuple[bytes, bytes]
Labelled = Sequence[tuple[str, str]]
# Maps a token rank to (template id, position) for each template with that token in its prefix.
_PrefixIndex = dict[int, list[tuple[int, int]]]

_MAX_TEMPLATE_BYTES = 16 << 20
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_FINDINGS_SCHEMA = """
    doc_id long, n_words long, phrases array<struct<start: long, label: string>>,
    matches array<struct<
        start: long, stop: long, template: int, label: string, containment: double, best: boolean>>
"""


def scan_licenses(
    documents: DataFrame,
    threshold: float = 0.8,
    templates: Labelled = TEMPLATES,
    phrases: Labelled = PHRASES,
) -> DataFrame:
    """Scan documents for licence notices.

    Returns ``doc_id``, ``n_words``, ``phrases``, ``matches``, ``labels`` and ``score`` per row.

    ``phrases`` lists every occurrence of a phrase as consecutive words. ``matches`` lists every
    (block, template) pair that meets ``threshold``, with word offsets. Blocks overlap by half and
    are at least twice as long as their template, so a notice falls within one block regardless of
    line wrapping. A match is ``best`` unless an overlapping match covers the same words and more,
    as a licence variant does. ``labels`` holds the sorted labels of the phrases and best matches,
    and ``score`` is the highest containment of any match, or 0 if there is none.

    Null and empty texts have no findings. Each row is scanned in full and independently, regardless
    of its id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_BYTES:
        raise ValueError(
            "too many templates to send to every task; scan with them in portions"
        )
    if any(not split_words(text.encode()) for _, text in phrases):
        raise ValueError("a phrase needs at least one word")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    index = TemplateIndex(templates, _token_frequencies(texts, templates), threshold)
    phrase_words = [(label, split_words(text.encode())) for label, text in phrases]
    findings = map_rows(
        texts, partial(_scan, index=index, phrases=phrase_words), _FINDINGS_SCHEMA
    )

    best_matches = F.filter("matches", lambda match: match.best)
    return findings.withColumns(
        {
            "labels": distinct_labels(F.concat("phrases.label", best_matches.label)),
            "score": F.coalesce(F.array_max("matches.containment"), F.lit(0.0)),
        }
    )


def distinct_labels(labels: Column) -> Column:
    """Deduplicate and sort an array of labels."""
    return F.array_sort(F.array_distinct(labels))


def split_words(text: bytes | None) -> list[bytes]:
    """Split text into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return (text or b"").translate(_NORMALISATION_TABLE).split()


class _Template(NamedTuple):
    label: str
    ranks: frozenset[int]
    needed: int


class _Match(NamedTuple):
    start: int
    stop: int
    template: int
    containment: float
    shared: frozenset[int]

    def outranks(self, other: "_Match") -> bool:
        if self.shared == other.shared:
            return self.containment > other.containment
        return self.shared > other.shared


class TemplateIndex:
    """An inverted index of each template's prefix (its rarest tokens), grouped by block size."""

    def __init__(
        self, templates: Labelled, frequencies: Mapping[Token, int], threshold: float
    ):
        sorted_tokens = sorted(
            _build_vocabulary(templates),
            key=lambda token: (frequencies.get(token, 0), token),
        )
        self._rank = {token: rank for rank, token in enumerate(sorted_tokens)}
        self._templates: list[_Template] = []
        self._prefixes: dict[int, _PrefixIndex] = {}
        for template_id, (label, text) in enumerate(templates):
            words = split_words(text.encode())
            ranks = sorted({self._rank[token] for token in pairwise(words)})
            if not ranks:
                raise ValueError(f"a template of {label} has fewer than two words")
            min_overlap = max(1, ceil(threshold * len(ranks) - 1e-9))
            self._templates.append(_Template(label, frozenset(ranks), min_overlap))
            prefix_index = self._prefixes.setdefault(block_stride(len(words)), {})
            for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
                prefix_index.setdefault(rank, []).append((template_id, position))

    def matches(self, words: list[bytes]) -> list[tuple]:
        """Return a (start, stop, template, label, containment, best) tuple for each match."""
        token_ranks = self._rank
        known_tokens = [
            (offset, token_ranks[token])
            for offset, token in enumerate(pairwise(words))
            if token in token_ranks
        ]
        matches = []
        for stride, prefix_index in self._prefixes.items():
            blocks = defaultdict(set)
            for offset, token in known_tokens:
                blocks[offset // stride].add(token)
                blocks[max(0, offset // stride - 1)].add(token)
            for block_id, tokens in blocks.items():
                start = block_id * stride
                stop = min(len(words), (block_id + 2) * stride + 1)
                for template_id in self._candidates(sorted(tokens), prefix_index):
                    template = self._templates[template_id]
                    if len(shared_tokens := template.ranks & tokens) >= template.needed:
                        containment = len(shared_tokens) / len(template.ranks)
                        matches.append(
                            _Match(start, stop, template_id, containment, shared_tokens)
                        )
        return list(self._judged(sorted(matches)))

    def _candidates(
        self, block_tokens: list[int], prefix_index: _PrefixIndex
    ) -> list[int]:
        """Return the ids of templates that pass the prefix, length and positional filters.

        ``block_tokens`` must be sorted by global rank. To pass, the block must contain a token from
        the template's prefix, have at least as many tokens as the minimum overlap, and still be
        able to reach that overlap with the tokens left on both sides after each shared token.
        """
        overlaps: dict[int, int] = {}
        for block_pos, token in enumerate(block_tokens):
            for template_id, template_pos in prefix_index.get(token, ()):
                _, ranks, min_overlap = self._templates[template_id]
                current_overlap = overlaps.get(template_id, 0)
                if len(block_tokens) < min_overlap or current_overlap < 0:
                    continue
                max_remaining = min(
                    len(block_tokens) - block_pos, len(ranks) - template_pos
                )
                overlaps[template_id] = (
                    current_overlap + 1
                    if current_overlap + max_remaining >= min_overlap
                    else -1
                )
        return [template_id for template_id, overlap in overlaps.items() if overlap > 0]

    def _judged(self, matches: list[_Match]) -> Iterator[tuple]:
        starts = [match.start for match in matches]
        lookback = 2 * max(self._prefixes, default=0)
        for match in matches:
            nearby = matches[
                bisect_left(starts, match.start - lookback) : bisect_left(
                    starts, match.stop
                )
            ]
            is_best = not any(
                other.stop > match.start and other.outranks(match) for other in nearby
            )
            label = self._templates[match.template].label
            yield match.start, match.stop, match.template, label, match.containment, is_best


def block_stride(template_length: int) -> int:
    """Return a template's block stride: its length in words, rounded up to a power of two."""
    return 1 << (template_length - 1).bit_length()


def _build_vocabulary(templates: Labelled) -> frozenset[Token]:
    return frozenset(
        token for _, text in templates for token in pairwise(split_words(text.encode()))
    )


def _token_frequencies(texts: DataFrame, templates: Labelled) -> dict[Token, int]:
    """Count each template token across the corpus. Other tokens cannot contribute to a match."""
    vocabulary = _build_vocabulary(templates)

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = Counter()
        for (text,) in rows:
            counts.update(filter(vocabulary.__contains__, pairwise(split_words(text))))
        return ((*token, n) for token, n in counts.items())

    partial_counts = map_rows(
        texts.select("text"), count_tokens, "first binary, second binary, n long"
    )
    totals = partial_counts.groupBy("first", "second").sum("n").collect()
    return {(bytes(first), bytes(second)): n for first, second, n in totals}


def _find_phrase_offsets(words: list[bytes], phrase: list[bytes]) -> Iterator[int]:
    start = -1
    for _ in range(words.count(phrase[0])):
        start = words.index(phrase[0], start + 1)
        if words[start : start + len(phrase)] == phrase:
            yield start


def _scan(
    rows: Iterator[tuple], index: TemplateIndex, phrases: list[tuple[str, list[bytes]]]
) -> Iterator[tuple]:
    for doc_id, text in rows:
        words = split_words(text)
        phrase_matches = [
            (start, label)
            for label, phrase in phrases
            for start in _find_phrase_offsets(words, phrase)
        ]
        yield doc_id, len(words), sorted(phrase_matches), index.matches(words)
