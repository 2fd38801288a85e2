"""Streaming intake of landed export files.

Landed files are read with Structured Streaming's file source, oldest first,
a bounded number of files or bytes per micro-batch. Every micro-batch has a fixed
cost, so a bound in bytes suits folders that many small files land in. Enrichment joins each micro-batch
with the bounded dimension tables (stream-static joins), so state is kept
only where a job needs it: for deduplication, running totals and windows.

Two sinks are used:

* append outputs go to Spark's Parquet file sink, whose commit log makes each
  micro-batch land exactly once, also across restarts;
* aggregates run in update mode and write each micro-batch's changed rows to
  their own `batch_id=N` folder of an update log. A replayed batch overwrites
  its own folder, so the log is idempotent, and the current table is the
  latest row per key (`read_update_log`).

Every query keeps its progress and state under a checkpoint folder, so a
stopped job resumes where it left off.

By default a job runs as `availableNow`: it processes every file that has
landed and stops, which is how a scheduler runs it; the next run resumes
from the checkpoint. Jobs that join the landing manifest read it when they
start, so a scheduled run always sees the current manifest; a job left
running continuously (`available_now=False`) should be restarted from time
to time to pick up manifest rows of files that land later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantscope.functions import utc_month
from grantscope.operators.enrich import PREAMBLE_RECORDS, enrich, keep_records
from grantscope.operators.report import with_share
from grantscope.sources.schemas import ENRICHED_FIELDS, LOCATION_FIELDS, WIDE_FIELDS
from grantscope.sources.tables import TABLE_SCHEMAS, Dimensions

LATENESS = "400 days"


def landed_records(
    spark: SparkSession,
    landing: str,
    files_per_batch: int = 1,
    schema: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream of wide records from files landing under `landing`, oldest file first.

    A micro-batch takes `files_per_batch` files or, if `bytes_per_batch` is given, as
    many files as fit into it, one at least.

    Files may sit in `file_id=N` folders; the schema names `file_id` so the
    folder value fills it.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(schema or TABLE_SCHEMAS["projects"])
        .option(*limit)
        .option("latestFirst", False)
        # Files are never too old to be read, however late they land.
        .option("maxFileAge", "36500000d")
        .parquet(landing)
    )


def _with_manifest(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach export and arrival times; callers hint the manifest for broadcast when bounded."""
    files = manifest.select(F.col("file_id").alias("_mf_id"), "exported_at", "arrived_at")
    return records.join(files, F.col("file_id") == F.col("_mf_id"), "left").drop("_mf_id")


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_incremental_load(
    records: DataFrame,
    dims: Dimensions,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Enrich landed records as they arrive and append them to `target`.

    Each kept record is written once with its file_id and record_no; late
    files are processed when they land and are never dropped.
    """
    rows = enrich(keep_records(records), dims).select(*ENRICHED_FIELDS, *LOCATION_FIELDS)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return _trigger(writer, available_now).start()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_ROW_COUNT_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def start_dedupe(
    records: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    state_provider: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Append each landed record once per (file_id, record_no) to `target`.

    The seen ids live in the query's state store and survive restarts, so a
    file delivered twice is not written twice. They grow with every record
    landed, so the state is kept in RocksDB (on local disk, checkpointed)
    rather than in executor memory. Spark records the provider in the
    checkpoint when the query first starts; the session setting is restored
    once the query is running.
    """
    rows = (
        records.where(F.col("record_no") > F.lit(PREAMBLE_RECORDS))
        .dropDuplicates(LOCATION_FIELDS)
        .select(*WIDE_FIELDS, *LOCATION_FIELDS)
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    if state_provider:
        return start_with_rocksdb(records.sparkSession, writer, available_now, state_provider)
    return _trigger(writer, available_now).start()


def start_with_rocksdb(
    spark: SparkSession, writer, available_now: bool = True, state_provider: str = ROCKSDB_PROVIDER
) -> StreamingQuery:
    """Start a query whose state is too large for executor memory; the session settings are restored.

    The state's rows are not counted, since that takes a lookup for every row written.
    """
    settings = {STATE_PROVIDER_CONF: state_provider, ROCKSDB_ROW_COUNT_CONF: "false"}
    return _start_under(spark, settings, writer, available_now)


SMALL_STATE_PARTITIONS = 16


def _start_with_small_state(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query that keeps few keys, whatever the number of records; the session settings are restored.

    Every micro-batch opens and saves each partition of the state, so there are few. No batch is run
    only to release expired state; the next one with records does that.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), SMALL_STATE_PARTITIONS)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    return _start_under(spark, settings, writer, available_now)


def _start_under(spark: SparkSession, settings: dict[str, str], writer, available_now: bool) -> StreamingQuery:
    """Start a query under `settings`, which it keeps; the session's own are restored."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return _trigger(writer, available_now).start()
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def update_log_writer(target: str):
    """foreachBatch function writing a batch's changed rows to `target/batch_id=N`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    return write


def read_update_log(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """Current rows of an update log: per key, the row of the latest batch."""
    log = spark.read.parquet(target)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values]
    )


def _start_update_log(rows: DataFrame, target: str, checkpoint: str, available_now: bool):
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update_log_writer(target))
    )
    return _start_with_small_state(rows.sparkSession, writer, available_now)


RUNNING_DDL = "income_group string, total_grant decimal(38,0), landed_at timestamp, file_id bigint"


def _running_totals_writer(target: str):
    """foreachBatch function writing the totals after each landed file to `target/batch_id=N`.

    Rows without a file hold the totals before the batch. So each batch knows all groups, and the next
    one reads no other.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("income_group", "landed_at", "file_id").agg(
            F.sum(F.col("grantamt").cast("decimal(38,0)")).alias("total_grant")
        )
        if batch_id:
            last = batch.sparkSession.read.schema(RUNNING_DDL).parquet(f"{target}/batch_id={batch_id - 1}")
            latest = F.max_by("total_grant", F.struct("landed_at", "file_id"))
            before = last.groupBy("income_group").agg(latest.alias("total_grant"))
            totals = totals.unionByName(before, allowMissingColumns=True)
        so_far = Window.partitionBy("income_group").orderBy("landed_at", "file_id")
        rows = totals.withColumn("total_grant", F.sum("total_grant").over(so_far))
        rows.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def start_running_grants(
    records: DataFrame,
    dims: Dimensions,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep grant totals per income group current as files land.

    `records` come from `landed_records`. For every landed file, in landing order, the groups that it
    changed are written with their new totals, however many files a micro-batch takes. A batch
    starts from the totals of the one before, so a restart neither loses nor recounts a file.
    """
    landed = records.select("*", F.col("_metadata.file_modification_time").alias("landed_at"))
    grants = (
        enrich(keep_records(landed), dims)
        .where(F.col("income_group").isNotNull())
        .select("income_group", "landed_at", "file_id", "grantamt")
    )
    writer = grants.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _running_totals_writer(target.rstrip("/"))
    )
    return _trigger(writer, available_now).start()


def running_grants_report(spark: SparkSession, target: str) -> DataFrame:
    """The current grant report from the running totals: totals and shares.

    A total beyond 64 bits is NULL, as in the batch report.
    """
    log = spark.read.schema(f"{RUNNING_DDL}, batch_id bigint").parquet(target)
    latest = F.max_by("total_grant", F.struct("batch_id", "landed_at", "file_id"))
    totals = log.groupBy("income_group").agg(latest.try_cast("bigint").alias("total_grant"))
    return with_share(totals, "total_grant", "share_pct").select(
        "income_group", "total_grant", "share_pct"
    )


def start_monthly_windows(
    records: DataFrame,
    manifest: DataFrame,
    dims: Dimensions,
    target: str,
    checkpoint: str,
    lateness: str = LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Records and grants per UTC export month and income group, by event time.

    The event time is the file's export time, watermarked `lateness` behind
    the latest export time seen: records older than that are dropped and
    their state is released. State is kept per UTC day (a tumbling window)
    and income group; calendar months are unions of whole UTC days, so
    `monthly_windows_table` adds the days of each month when it reads them.
    """
    rows = _with_manifest(enrich(keep_records(records), dims), manifest)
    days = (
        rows.withWatermark("exported_at", lateness)
        .groupBy(F.window("exported_at", "1 day").alias("day"), "income_group")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("grantamt").alias("total_grant"))
        .select(F.col("day.start").alias("day_start"), "income_group", "records", "total_grant")
    )
    return _start_update_log(days, target, checkpoint, available_now)


def monthly_windows_table(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly windows: (month, income_group, records, total_grant)."""
    days = read_update_log(spark, target, ["day_start", "income_group"])
    return days.groupBy(utc_month("day_start").alias("month"), "income_group").agg(
        F.sum("records").alias("records"), F.sum("total_grant").alias("total_grant")
    )


def start_unresolved_names(
    records: DataFrame,
    manifest: DataFrame,
    dims: Dimensions,
    table_target: str,
    alerts_target: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Track country names that resolve to no code.

    Two queries share the stream: an alert sink that receives each name once,
    the first time it lands (its seen names are kept in state), and a table
    with each name's first file and running record count.
    """
    unresolved = (
        _with_manifest(enrich(keep_records(records), dims), manifest)
        .where(F.col("country_code").isNull())
        .select("countryname", "file_id", "arrived_at")
    )
    alerts = (
        unresolved.dropDuplicates(["countryname"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/alerts")
        .option("path", alerts_target)
    )
    first = F.min(F.struct(F.col("arrived_at"), F.col("file_id")))
    table = unresolved.groupBy("countryname").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("records")
    ).select(
        "countryname",
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_first.arrived_at").alias("first_arrived_at"),
        "records",
    )
    return [
        _start_with_small_state(records.sparkSession, alerts, available_now),
        _start_update_log(table, table_target, f"{checkpoint.rstrip('/')}/table", available_now),
    ]


def unresolved_names_table(spark: SparkSession, target: str) -> DataFrame:
    """Current unresolved names: first file, its arrival time and running record count."""
    return read_update_log(spark, target, ["countryname"])
