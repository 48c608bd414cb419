"""Queries that run the corpus operators with production settings on a Parquet data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm.embedding_dedup import embedding_groups
from funnelhouse.llm.exact_dedup import StreamingDeduplicator
from funnelhouse.llm.licenses import distinct_labels, scan_licenses
from funnelhouse.llm.mixing import MixConfig, plan_mix
from funnelhouse.llm.packing import SEQUENCE_TOKENS, pack_pieces, pool_count
from funnelhouse.llm.sharding import assign_shards
from funnelhouse.llm.simhash import simhash_groups
from funnelhouse.llm.substring_dedup import remove_repeated_passages
from funnelhouse.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from funnelhouse.llm.toxicity import ToxicityModel, train_toxicity
from funnelhouse.sources.files import join_path
from funnelhouse.sources.scratch import new_scratch_dir

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 16
MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` without enforcing a schema."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL for the named query. It is not designed to scale."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model using the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.where(~is_held_out()))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Return each document piece's placement, token ``ids`` and their checksum."""
    return pack_pieces(_pieces_with_checksums(documents), pool_count(documents))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's placement, with a checksum instead of its token ids."""
    return pack_pieces(
        _pieces_with_checksums(documents).drop("ids"), pool_count(documents)
    )


def _pieces_with_checksums(documents: DataFrame) -> DataFrame:
    pieces = tokenize_and_split(
        documents, resolve_tokenizer_path(TOKENIZER), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the manifest."""
    return packing_manifest(read_corpus(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine threshold of 0.9."""
    return embedding_groups(read_corpus(spark, data_dir, "embeddings"), threshold=0.9)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards balanced by byte size."""
    return assign_shards(read_corpus(spark, data_dir), shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word spans and report the number of words removed per document."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir), window=35)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document mentions or quotes."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(distinct_labels(F.col("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    groups = simhash_groups(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. Reuse ``output_dir`` to resume the stream."""
    state_dir = output_dir or new_scratch_dir(spark, "exact-dedup")
    stream = StreamingDeduplicator(
        spark, join_path(data_dir, "documents.parquet"), state_dir
    )
    stream.catch_up()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return stream.decisions().select("doc_id", "keep_id", "group_size", "kept", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted toxicity probability for each document."""
    documents = read_corpus(spark, data_dir)
    score = toxicity_model(documents, data_dir).score()
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    plan = plan_mix(read_corpus(spark, data_dir), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
