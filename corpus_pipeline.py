"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema and pass extra columns through unchanged, regardless of
their names. Texts are processed in full regardless of length, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.llm.exact_dedup import drop_exact_duplicates
from funnelhouse.llm.mixing import mix
from funnelhouse.llm.queries import (
    MIX_CONFIG,
    packed_pieces,
    read_corpus,
    toxicity_model,
)
from funnelhouse.llm.simhash import drop_near_duplicates
from funnelhouse.llm.toxicity import drop_toxic
from funnelhouse.sources.scratch import stage


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents with a classifier trained on the labelled corpus in ``sf_dir``.

    ``docs`` need not contain the training documents. Scores depend only on the text, with null
    treated as empty, so duplicate rows get the same result. A score of exactly 0.5 is rejected.
    """
    return drop_toxic(docs, toxicity_model(read_corpus(spark, sf_dir), sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace.

    Null, empty and blank texts compare equal. The longest text is kept, with ties broken by the
    smallest id (nulls last). Fully duplicated rows are reduced to exactly one.
    """
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of SimHash near-duplicates.

    The row with the smallest id is kept, with ties broken by the smallest text. Null and blank
    texts have fingerprint 0 and are matched like any other. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share.

    Copies keep their id, and one copy per source may be truncated. Null is treated as its own
    source. Duplicate rows and rows with a null id each count, and rows with no words are dropped.
    """
    return mix(docs, MIX_CONFIG)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every document copy into training sequences, one row per piece.

    Each row holds its token ``ids``, which ``packing.assemble_sequences`` concatenates into one row
    per sequence. A null or empty text yields only the end token. Duplicate rows and rows with a
    null id are each packed. Ties between placements are broken by the tightest fit.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, writing each result to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
