"""Small synthetic corpora for tests."""

import random
import re

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that operators use internally, to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key size score shard slot rank node bucket text_hash lot taken twin file kept digest "
    "content copy document fingerprint component_id ids length piece offset toxic _metadata _lane"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an be ço du é fi go ha ñi ka lo mü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return rows covering nulls, blank and long texts, and duplicate texts, rows and IDs."""
    return [
        document(1, generate_text(1, 80)),
        document(1, generate_text(1, 80)),
        document(2, generate_text(1, 80).replace(" ", " \t\n", 3), "de", "books"),
        document(3, None, None, None),
        document(4, ""),
        document(5, " \n\v\f\r", source=None),
        document(None, generate_text(2, 60), source="Books"),
        document(None, generate_text(3, 50)),
        document(6, generate_text(3, 50), source=None),
        document(7, generate_text(4, long_words), "fr"),
        document(
            8, "ÉCOLE İstanbul ΟΔΟΣ é no break \x1c 😀 \x00 it's 42<|endoftext|>"
        ),
        document(9, generate_text(5, 45), source="books"),
        document(9, generate_text(6, 45), source="books"),
        document(-(2**63), "one"),
        document(2**63 - 1, "One", source="é"),
    ]


def documents(spark, rows, num_partitions: int = 3):
    return make_df(spark, SCHEMA, rows).coalesce(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
