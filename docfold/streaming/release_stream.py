"""Streaming jobs over the release-row table, read as a stream of Parquet files.

Every job checkpoints its source offsets (``checkpointLocation``) and writes idempotently, so a
restart replays at most the last micro-batch and neither loses nor double-counts rows:

* release file counts keep a streaming aggregate (one state row per release) and overwrite the
  result table with the updated counts after every batch;
* daily load counts and sunset deletes land each batch's partial aggregates in their own
  ``batch_id=N`` folder, overwriting that folder on a replay, and derive the final result from
  the landed table with an ordinary batch query.

No watermark is set: late rows are never dropped.  ``trigger(availableNow=True)`` processes
everything present and stops; a long-running deployment uses a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold import schemas
from docfold.functions.releases import whole_release
from docfold.operators.aggregates import NoLatestRelease, shared_file_ids
from docfold.operators.joins import exclude_shared_ids

RELEASE_COUNTS = "release_version decimal(10,2), file_count bigint"
DAILY = "day date, file_id bigint, rows bigint"
RETIRED = "file_id bigint, release_sunset_version decimal(10,2), copies bigint"
MAXIMA = "latest decimal(10,2)"


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def release_row_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Release rows as a stream.

    ``source`` is a folder that receives Parquet files of release rows (a table folder), or a
    single Parquet file, in which case its folder is watched for files of that name.  Which of
    the two it is comes from Spark's own listing, so any file system works.
    """
    reader = (spark.readStream.schema(schemas.AR_FILE_INFO)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    path = source.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    listed = spark.read.schema(schemas.AR_FILE_INFO).parquet(path).inputFiles()
    if listed and not any(f"/{name}/" in f for f in listed):
        folder = path.rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_release_file_counts(rows: DataFrame, file: DataFrame, result: str,
                               checkpoint: str) -> DataFrame:
    """Keep per-release file counts current in the table at ``result`` and return it.

    Each streamed release row is paired with its stored file (static table); the counts per
    release (NULL its own group) are a streaming aggregate in complete mode.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], RELEASE_COUNTS).write.mode("ignore").parquet(result)
    counts = (rows.select("file_id", "release_version")
              .join(file.select("file_id"), "file_id")
              .groupBy("release_version").agg(F.count(F.lit(1)).alias("file_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.schema(RELEASE_COUNTS).parquet(result)


def stream_daily_load_counts(rows: DataFrame, landing: str, checkpoint: str) -> DataFrame:
    """Release rows loaded per UTC day, and the distinct files among them."""
    spark = rows.sparkSession
    spark.createDataFrame([], DAILY).write.mode("overwrite").parquet(f"{landing}/batch_id=-1")

    def land(batch: DataFrame, batch_id: int) -> None:
        (batch.select(utc_day("loaded_at").alias("day"), "file_id")
         .groupBy("day", "file_id").agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{landing}/batch_id={batch_id}"))

    _run(rows.writeStream.foreachBatch(land), checkpoint)
    landed = spark.read.schema(DAILY).parquet(landing)
    return landed.groupBy("day").agg(F.sum("rows").cast("bigint").alias("release_rows"),
                                     F.countDistinct("file_id").alias("distinct_files"))


def stream_sunset_deletes(rows: DataFrame, file: DataFrame, landing: str,
                          checkpoint: str) -> DataFrame:
    """Delete targets over everything streamed so far.

    The target is the latest release of all streamed rows, rounded to a whole release; the
    result is one row per stored file and retired release row at that sunset, NULL and shared
    public ids excluded, repeats kept.  Fails when no streamed row has a release number.
    """
    spark = rows.sparkSession
    ids = (file.select("file_id", "dl_file_id").where(F.col("dl_file_id").isNotNull()))
    ids = exclude_shared_ids(ids, shared_file_ids(file).select("dl_file_id"))
    retired_landing, maxima_landing = f"{landing}/retired", f"{landing}/maxima"
    spark.createDataFrame([], RETIRED).write.mode("overwrite").parquet(
        f"{retired_landing}/batch_id=-1")
    spark.createDataFrame([], MAXIMA).write.mode("overwrite").parquet(
        f"{maxima_landing}/batch_id=-1")

    def land(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("release_sunset_version").isNotNull())
         .groupBy("file_id", "release_sunset_version")
         .agg(F.count(F.lit(1)).alias("copies"))
         .write.mode("overwrite").parquet(f"{retired_landing}/batch_id={batch_id}"))
        (batch.agg(F.max("release_version").alias("latest"))
         .write.mode("overwrite").parquet(f"{maxima_landing}/batch_id={batch_id}"))

    _run(rows.writeStream.foreachBatch(land), checkpoint)
    latest = spark.read.schema(MAXIMA).parquet(maxima_landing).agg(F.max("latest")).first()[0]
    if latest is None:
        raise NoLatestRelease("cannot compute deletes: no streamed row has a release number")
    target = whole_release(F.lit(latest).cast(schemas.RELEASE))
    retired = spark.read.schema(RETIRED).parquet(retired_landing)
    return (retired.where(F.col("release_sunset_version") == target).join(ids, "file_id")
            .select(F.explode(F.array_repeat("dl_file_id", F.col("copies").cast("int")))
                    .alias("dl_file_id")))


def _landed(rows: DataFrame, schema: str, landing: str, checkpoint: str, summarise) -> DataFrame:
    """Stream ``rows`` into a table that holds ``summarise(batch)`` of every batch, and return it."""
    spark = rows.sparkSession
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{landing}/batch_id=-1")

    def land(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{landing}/batch_id={batch_id}")

    _run(rows.writeStream.foreachBatch(land), checkpoint)
    return spark.read.schema(schema).parquet(landing)


def stream_index_actions(rows: DataFrame, file: DataFrame, landing: str, checkpoint: str) -> DataFrame:
    """``(dl_file_id, release, action)``: when each public id comes into force and goes out again.

    A release row is in force from its release up to its sunset.  The rows of an id are merged into
    stretches without a gap; each begins with an upsert and, if it ends, ends with a delete.  As the
    log is derived from all landed rows, late and repeated rows change nothing.
    """
    landed = _landed(rows, "file_id bigint, start decimal(10,2), end decimal(10,2)", landing, checkpoint, lambda batch: (
        batch.where("release_version is not null and (release_sunset_version is null or release_sunset_version > release_version)")
        .select("file_id", F.col("release_version").alias("start"), F.col("release_sunset_version").alias("end")).distinct()))
    ids = file.select("file_id", "dl_file_id").where(F.col("dl_file_id").isNotNull())
    # There are few releases, so few distinct stretches are left of an id that very many files hold.
    spans = landed.join(ids, "file_id").select("dl_file_id", "start", F.isnull("end").alias("open"), "end").distinct()
    before = Window.partitionBy("dl_file_id").orderBy("start", "open", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(~F.max("open").over(before) & (F.col("start") > F.max("end").over(before)),
                       F.count(F.lit(1)).over(before) == 0)
    upto = Window.partitionBy("dl_file_id").orderBy("start", "open", "end").rowsBetween(Window.unboundedPreceding, 0)
    merged = (spans.withColumn("apart", apart).withColumn("stretch", F.count_if("apart").over(upto))
              .groupBy("dl_file_id", "stretch").agg(F.min("start").alias("start"), F.max("open").alias("open"), F.max("end").alias("end")))
    actions = F.array(F.struct(F.col("start").alias("release"), F.lit("upsert").alias("action")),
                      F.struct(F.when(~F.col("open"), F.col("end")).alias("release"), F.lit("delete").alias("action")))
    return merged.select("dl_file_id", F.inline(actions)).where(F.col("release").isNotNull())


def stream_upload_sessions(rows: DataFrame, file: DataFrame, landing: str, checkpoint: str, gap_days: int = 7) -> DataFrame:
    """Upload sessions of each package: release rows loaded at most ``gap_days`` after the one before.

    Rows are summed up by file and day first.  A day never falls into two sessions, so sessions are
    found over the days of a package, however many rows it has.  All landed rows count, late ones too.
    """
    landed = _landed(rows, "file_id bigint, day date, first timestamp, last timestamp, rows bigint", landing, checkpoint, lambda batch: (
        batch.groupBy("file_id", utc_day("loaded_at").alias("day")).agg(
            F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"), F.count(F.lit(1)).alias("rows"))))
    loads = landed.join(file.select("file_id", "package_id"), "file_id")
    days = loads.groupBy("package_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
    order = Window.partitionBy("package_id").orderBy("day")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    days = days.withColumn("new", F.coalesce(gap > gap_days * 86_400_000_000, F.lit(True)))
    days = days.withColumn("session", F.count_if("new").over(order))
    sessions = days.groupBy("package_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("rows").alias("release_rows"))
    same = lambda a, b, key: F.col(f"{a}.package_id").eqNullSafe(F.col(f"{b}.package_id")) & (F.col(f"{a}.{key}") == F.col(f"{b}.{key}"))
    files = (loads.alias("l").join(days.alias("d"), same("l", "d", "day")).select("l.package_id", "d.session", "l.file_id").distinct()
             .groupBy("package_id", "session").agg(F.count(F.lit(1)).alias("files")))
    return sessions.alias("s").join(files.alias("f"), same("s", "f", "session")).select(
        "s.package_id", "session_start", "session_end", "release_rows", "files")
