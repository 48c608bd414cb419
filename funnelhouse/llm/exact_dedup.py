"""Incremental exact deduplication of a Parquet corpus with stateful streaming.

The first stream writes a digest of each new document to a narrow ledger table. The second keeps one
RocksDB state record per digest, with no TTL: the occurrence count, the location of the first
occurrence, and the id and location of the one to keep. When a digest recurs, the texts are fetched
by location and compared in full, so a hash collision never drops a document. Texts are not stored
in the state, and all row processing uses native Spark operators.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.functions.columns import coalesce_zero
from funnelhouse.llm.key_sets import KeySet
from funnelhouse.llm.texts import coalesce_empty, remove_whitespace
from funnelhouse.operators.joins import salted_join, union_by_name
from funnelhouse.sources.files import is_complete, join_path, list_names, mark_complete
from funnelhouse.sources.scratch import new_scratch_dir, stage

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    # All stores on an executor share ``rocksdb.maxMemoryUsageMB``, regardless of partition count.
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}
_MAX_EXPLICIT_FILES = 10_000

_LOCATOR_COLUMNS = ["file", "row"]
# The minimum struct is kept: the longest original text, with ties broken by id, then location.
_OCCURRENCE_TYPE = (
    "struct<minus_length: int, unnamed: boolean, doc_id: long, file: long, row: long>"
)
_LEDGER_SCHEMA = f"digest binary, copy {_OCCURRENCE_TYPE}"
_BATCH_SCHEMA = f"{_LEDGER_SCHEMA}, group_size long, keeper {_OCCURRENCE_TYPE}, witness struct<file: long, row: long>"
_VERIFICATION_SCHEMA = "digest binary, texts long, fetched long"


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as 32 bytes. This is the default digest function."""
    return F.unhex(F.sha2(content, 256))


class StreamingDeduplicator:
    """Incrementally deduplicates the Parquet file or directory ``source``.

    State is stored in ``state_dir``, which must be on shared storage.

    Texts are duplicates if they are identical after removing whitespace, with null treated as
    empty. The text with the most code points is kept, with ties broken by smallest id, nulls last.
    Among identical rows, exactly one is kept. Source files may be added but not changed or removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        files_per_batch: int = 10_000,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._state_dir = state_dir
        self._files_per_batch = files_per_batch
        self._digest = digest

    def catch_up(self) -> None:
        """Ingest all new source files. Idempotent, so it is safe to retry after a failure."""
        session = self._streaming_session()
        ledger_path = join_path(self._state_dir, "ledger")
        # Braces turn the name into a glob, because a single file cannot be streamed directly.
        parent, slash, name = self._source.rstrip("/").rpartition("/")
        documents = (
            session.readStream.schema(self._spark.read.parquet(self._source).schema)
            .option("maxFilesPerTrigger", self._files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(f"{parent}{slash}{{{name}}}")
        )
        digests = _extract_occurrences(documents).select(
            self._digest(F.col("content")).alias("digest"), "copy"
        )
        self._run(
            digests.writeStream.format("parquet").option("path", ledger_path), "digests"
        )

        occurrences = session.readStream.schema(_LEDGER_SCHEMA).parquet(ledger_path)
        first_location = F.first(F.struct("copy.file", "copy.row")).alias("witness")
        duplicate_groups = (
            occurrences.groupBy("digest")
            .agg(*_group(), first_location)
            .where("group_size > 1")
        )
        writer = union_by_name([occurrences, duplicate_groups]).writeStream.outputMode(
            "update"
        )
        self._run(writer.foreachBatch(self._record), "groups")

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per ingested row.

        ``file`` (a hash of the file path) and ``row`` (the row index) locate the row in the source.
        """
        rows = self._recorded("rows", _BATCH_SCHEMA)
        groups = (
            rows.where(F.col("group_size").isNotNull())
            .groupBy("digest")
            .agg(
                F.max("group_size").alias("group_size"), F.min("keeper").alias("keeper")
            )
        )
        with_groups = salted_join(_arrivals(rows), groups, ["digest"], "left")
        collisions = (
            self._recorded("checks", _VERIFICATION_SCHEMA)
            .where("texts > 1")
            .select("digest")
        )
        if not collisions.isEmpty():
            colliding_rows = _arrivals(rows).join(collisions, "digest", "left_semi")
            non_colliding_rows = with_groups.join(collisions, "digest", "left_anti")
            with_groups = union_by_name(
                [non_colliding_rows, self._regroup(colliding_rows)]
            )

        canonical = F.coalesce("keeper", "copy")
        return with_groups.select(
            "copy.doc_id",
            canonical["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical == F.col("copy")).alias("kept"),
            "digest",
            "copy.file",
            "copy.row",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        kept_locations = KeySet(
            self.decisions().where("kept").select(*_LOCATOR_COLUMNS)
        )
        documents = self._spark.read.parquet(self._source)
        with_locations = documents.select(
            F.struct("*").alias("document"), *_build_row_locator(documents)
        )
        return kept_locations.keep(with_locations).select("document.*")

    def _streaming_session(self) -> SparkSession:
        """Create a session with the caller's config plus RocksDB state, leaving theirs intact."""
        session = self._spark.newSession()
        inherited_conf = session.conf.getAll
        for key, value in (self._spark.conf.getAll | _STATE_SETTINGS).items():
            if key in _STATE_SETTINGS or inherited_conf.get(key) != value:
                session.conf.set(key, value)
        return session

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint_dir = join_path(self._state_dir, "checkpoints", name)
        writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch and verify each digest match against its group's first occurrence."""
        batch_dir = join_path(self._state_dir, "batches", str(batch_id))
        if is_complete(self._spark, batch_dir):
            # The state store commits only if the batch is computed.
            batch.write.format("noop").mode("overwrite").save()
            return
        batch.write.mode("overwrite").parquet(join_path(batch_dir, "rows"))
        rows = self._spark.read.schema(_BATCH_SCHEMA).parquet(
            join_path(batch_dir, "rows")
        )

        groups = rows.where(F.col("group_size").isNotNull())
        digest_matches = salted_join(
            _arrivals(rows), groups.select("digest"), ["digest"]
        )
        locations = digest_matches.select("copy.file", "copy.row").union(
            groups.select("witness.*")
        )
        locations = stage(locations.distinct(), "hits")
        (
            self._fetch(locations)
            .groupBy("content")
            .count()
            .groupBy(self._digest(F.col("content")).alias("digest"))
            .agg(F.count("*").alias("texts"), F.sum("count").alias("fetched"))
            .write.mode("overwrite")
            .parquet(join_path(batch_dir, "checks"))
        )
        checks = self._spark.read.schema(_VERIFICATION_SCHEMA).parquet(
            join_path(batch_dir, "checks")
        )
        if (
            num_missing := locations.count()
            - checks.agg(coalesce_zero(F.sum("fetched"))).first()[0]
        ):
            raise FileNotFoundError(
                f"{num_missing} known documents are no longer in {self._source}"
            )
        mark_complete(self._spark, batch_dir)

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Read the occurrences at ``locations``, pruning other files when only a few are needed."""
        documents = self._spark.read.parquet(self._source)
        file_hashes = [
            row.file
            for row in locations.select("file").distinct().take(_MAX_EXPLICIT_FILES + 1)
        ]
        if len(file_hashes) <= _MAX_EXPLICIT_FILES:
            documents = documents.where(
                _build_row_locator(documents)[0].isin(file_hashes)
            )
        with_locations = _extract_occurrences(documents).select(
            "*", "copy.file", "copy.row"
        )
        return KeySet(locations).keep(with_locations).select("content", "copy")

    def _regroup(self, colliding_rows: DataFrame) -> DataFrame:
        """Resolve hash collisions by regrouping the affected rows on their full content."""
        locations = stage(colliding_rows.select("copy.file", "copy.row"), "suspects")
        occurrences = stage(self._fetch(locations), "collisions")
        with_groups = salted_join(
            occurrences, occurrences.groupBy("content").agg(*_group()), ["content"]
        )
        return with_groups.withColumn("digest", self._digest(F.col("content"))).drop(
            "content"
        )

    def _recorded(self, table: str, schema: str) -> DataFrame:
        batches_root = join_path(self._state_dir, "batches")
        batch_dirs = (
            join_path(batches_root, name)
            for name in list_names(self._spark, batches_root)
        )
        paths = [
            join_path(batch_dir, table)
            for batch_dir in batch_dirs
            if is_complete(self._spark, batch_dir)
        ]
        return self._spark.read.schema(schema).parquet(*paths)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame by staging it as Parquet for :class:`StreamingDeduplicator`."""
    spark = documents.sparkSession
    scratch_dir = new_scratch_dir(spark, "exact-dedup")
    source = join_path(scratch_dir, "documents")
    documents.write.parquet(source, compression="zstd")
    deduplicator = StreamingDeduplicator(spark, source, join_path(scratch_dir, "state"))
    deduplicator.catch_up()
    return deduplicator.survivors()


def _build_row_locator(documents: DataFrame) -> list[Column]:
    metadata = documents.metadataColumn("_metadata")
    return [
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    ]


def _extract_occurrences(documents: DataFrame) -> DataFrame:
    occurrence = F.struct(
        (-F.length(coalesce_empty("text"))).alias("minus_length"),
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        *_build_row_locator(documents),
    )
    return documents.select(
        remove_whitespace("text").alias("content"), occurrence.alias("copy")
    )


def _group() -> list[Column]:
    return [F.count("*").alias("group_size"), F.min("copy").alias("keeper")]


def _arrivals(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("group_size").isNull()).select("digest", "copy")
