"""Validating feeds as they arrive, with Structured Streaming.

Every job reads a streaming source, validates each micro-batch with the same
expressions as the batch jobs, and keeps its progress in a checkpoint folder,
so a stopped job restarts where it left off:

* file sources (XML files, JSON Lines files, Parquet drops) record which files
  each batch read, so a restart never reads a finished file again;
* ``foreachBatch`` sinks write each batch into its own ``batch_id=<n>``
  folder with overwrite, so a batch that is replayed after a stop replaces its
  own partial output instead of adding to it - every record lands exactly once;
* the join job appends to a JSON Lines file sink, whose own log gives
  exactly-once output.

All jobs run with an ``availableNow`` trigger by default: they process what
has landed, in batches, and stop; scheduling them again continues the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedconform.operators import join as J
from feedconform.operators import validate as V
from feedconform.sources import files
from feedconform.sources.contracts import Contract

BATCH_COLUMN = "batch_id"
DIGEST = "_digest"
# So many landed files at most make one micro-batch.
FILES_PER_BATCH = 1000


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def spread(records: DataFrame) -> DataFrame:
    """Deal each batch to all cores: a batch of a few landed files would otherwise be
    validated by as many tasks, however large they are."""
    return records.repartition(records.sparkSession.sparkContext.defaultParallelism)


def split_sinks(validate: Callable[[DataFrame], DataFrame], valid_columns: Sequence[str],
                rejected_columns: Sequence[str], valid_sink: str, rejected_sink: str):
    """A ``foreachBatch`` function writing valid and rejected records of each
    batch to their sinks, replacing that batch's folder if it ran before."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate(batch).persist()
        try:
            checked.where(F.col("_valid")).select(*valid_columns).write.mode("overwrite") \
                .parquet(f"{valid_sink}/{BATCH_COLUMN}={batch_id}")
            checked.where(~F.col("_valid")).select(*rejected_columns).write.mode("overwrite") \
                .parquet(f"{rejected_sink}/{BATCH_COLUMN}={batch_id}")
        finally:
            checked.unpersist()
    return write_batch


def _rejected_columns(keep: Sequence[str], contract: Contract) -> list:
    """Quarantine columns: the record's keys and fields, verdict, issues, the
    error message and the untouched payload."""
    return [*keep, *[f"`{n}`" for n in contract.names], "_valid", "_issues",
            V.error_message(F.col("_issues")).alias("message"), "_raw"]


def validate_json_stream(records: DataFrame, column: str, contract: Contract, keep: Sequence[str],
                         valid_sink: str, rejected_sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Validate a stream of JSON records into a valid sink (keep columns,
    declared fields, _valid) and a quarantine (the same plus issues, message
    and payload)."""
    valid_cols = [*keep, *[f"`{n}`" for n in contract.names], "_valid"]
    fn = split_sinks(lambda b: V.validate_json(b, column, contract, keep), valid_cols,
                     _rejected_columns(keep, contract), valid_sink, rejected_sink)
    return _run(spread(records).writeStream.foreachBatch(fn), checkpoint, once)


def validate_xml_file_stream(spark: SparkSession, landing: str, contract: Contract, valid_sink: str,
                             rejected_sink: str, checkpoint: str, row_tag: str = "activity",
                             files_per_batch: int = FILES_PER_BATCH, once: bool = True) -> StreamingQuery:
    """Validate XML files as they land in ``landing``, each file once."""
    elements = files.xml_elements(spark, landing, row_tag, stream=True, files_per_batch=files_per_batch)
    keep = ["feed_file"]
    valid_cols = [*keep, *[f"`{n}`" for n in contract.names], "_valid"]
    fn = split_sinks(lambda b: V.validate_xml(b, "xml", contract, keep), valid_cols,
                     _rejected_columns(keep, contract), valid_sink, rejected_sink)
    return _run(elements.writeStream.foreachBatch(fn), checkpoint, once)


def validate_json_lines_file_stream(spark: SparkSession, landing: str, contract: Contract, valid_sink: str,
                                    rejected_sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
                                    once: bool = True) -> StreamingQuery:
    """Validate JSON Lines files as they land in ``landing``, each file once;
    blank lines are no record."""
    text = spark.readStream.option("maxFilesPerTrigger", files_per_batch).format("text").load(landing)
    lines = text.select(F.col("_metadata.file_name").alias("feed_file"), F.col("value").alias("line")) \
        .where(~F.col("line").rlike(r"^\s*$"))
    return validate_json_stream(lines, "line", contract, ["feed_file"], valid_sink, rejected_sink,
                                checkpoint, once)


def join_export_stream(records: DataFrame, column: str, contract: Contract, descriptions: DataFrame,
                       keys: Sequence[tuple[str, str]], out: str, checkpoint: str,
                       keep: Sequence[str] = ("record_id",), once: bool = True) -> StreamingQuery:
    """Validate streamed records, left-join the valid ones to a fixed table of
    valid descriptions and append code with description to a JSON Lines folder.

    A stream-static left outer join: each batch joins against the same
    description table, which Spark broadcasts when its measured size allows.
    """
    valid = V.filter_valid(V.validate_json(spread(records), column, contract, list(keep)), contract, list(keep))
    joined = J.left_join(valid, descriptions, keys)
    out_df = joined.select(*keep, "activityTypeCode", "activityTypeDescription")
    writer = out_df.writeStream.format("json").option("path", out).option("ignoreNullFields", "true") \
        .outputMode("append")
    return _run(writer, checkpoint, once)


def slot_counts_stream(records: DataFrame, column: str, contract: Contract, time_column: str, out: str,
                       checkpoint: str, slot: str = "10 minutes", once: bool = True) -> StreamingQuery:
    """Count streamed records per fixed slot of arrival, valid and rejected.

    Slots are aligned to 1970-01-01 UTC. Each batch writes the counts of its own
    records into its own folder, so no state is kept, a record counts however late
    it lands, and a replayed batch replaces its counts. ``slot_counts`` adds them up.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = V.validate_json(batch, column, contract, [time_column], values=False)
        counts = checked.groupBy(F.window(time_column, slot).alias("w")).agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("_valid")).alias("valid"),
            F.count_if(~F.col("_valid")).alias("rejected"))
        counts.select(F.col("w.start").alias("slot_start"), "records", "valid", "rejected") \
            .write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")

    return _run(spread(records).writeStream.foreachBatch(write_batch), checkpoint, once)


def slot_counts(spark: SparkSession, out: str) -> DataFrame:
    """Each slot's counts over all batches."""
    return spark.read.parquet(out).groupBy("slot_start").agg(
        *(F.sum(c).alias(c) for c in ("records", "valid", "rejected")))


def first_copies_stream(records: DataFrame, same: Sequence[str], order: Sequence[str], out: str, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Pass on each streamed record once and drop its later copies, however late they come.

    Records that agree in all ``same`` columns are copies; of those in one batch, the first
    by ``order`` is passed on. The sink itself is the memory: a batch is compared
    with the digests that earlier batches passed on, so nothing expires, and a replayed
    batch finds the same records again. Only digests are read, and where the batch is
    small Spark sends it to them instead of moving them.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        digest = F.unhex(F.sha2(F.to_json(F.struct(*same), {"ignoreNullFields": "false"}), 256))
        row = F.struct(*order, F.struct(*batch.columns).alias("record"))
        first = batch.groupBy(digest.alias(DIGEST)).agg(F.min(row).alias("first")).select(DIGEST, "first.record.*")
        if batch_id:
            passed = spark.read.schema(f"{DIGEST} binary, {BATCH_COLUMN} bigint").parquet(out) \
                .where(F.col(BATCH_COLUMN) < batch_id).select(DIGEST)
            known = passed.join(first.select(DIGEST), DIGEST, "left_semi")
            first = first.join(known, DIGEST, "left_anti")
        first.write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")

    return _run(records.writeStream.foreachBatch(write_batch), checkpoint, once)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """All records of a ``foreachBatch`` sink, without the batch column."""
    return spark.read.parquet(sink).drop(BATCH_COLUMN)
