"""Structured Streaming jobs over the loading feeds.

Each ``start_*`` function wires a stream from a source DataFrame (any
``readStream``) to checkpointed sinks and returns the started queries; each
``read_*`` function reads the maintained result back as a batch DataFrame.
Restarting with the same folders resumes from the last committed batch: the
file sinks and the batch-id keyed writers in :mod:`roadlens.streaming.landing`
make every batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators import camera_log as cl
from roadlens.operators import camera_volumes as cv
from roadlens.operators import direction_profiles as dp
from roadlens.operators import passages as ps
from roadlens.streaming.landing import land_new_keys, latest_versions, read_landed, write_batch_versions

SLOT_KEYS = ["crsrd_id", "cctv_id", "date", "day_type", "hour", "minute"]


def _slot_start(ts: str, minutes: int) -> F.Column:
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                (F.floor(F.minute(t) / minutes) * minutes).cast("int"), F.lit(0))


def _run(writer, trigger_once: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


# ------------------------------------------------- camera slot volumes

def start_camera_slot_volumes(log_stream: DataFrame, master: DataFrame, out_dir: str,
                              checkpoint_dir: str, lateness_minutes: int = 120,
                              minutes: int = 30, trigger_once: bool = True
                              ) -> list[StreamingQuery]:
    """Half-hour through / left volumes per camera, with a lateness bound on load time.

    A row is late when it was loaded more than ``lateness_minutes`` after the end
    of its slot; late rows go to ``out_dir/late`` with their lateness. Each batch
    adds its sums per slot to ``out_dir/volumes`` (read them with
    :func:`read_camera_slot_volumes`). A slot can't change any more once rows loaded
    after its bound have arrived; it is then written to ``out_dir/final``, once. Only load times
    decide that, so a camera whose clock runs ahead closes no slot early.
    """
    bound = F.expr(f"INTERVAL {minutes + lateness_minutes} MINUTES")
    spark = log_stream.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("slot_start", _slot_start("reg_dt", minutes)).persist()
        late = F.col("ins_dt") > F.col("slot_start") + bound
        lateness = F.timestamp_diff("SECOND", F.col("slot_start") + F.expr(f"INTERVAL {minutes} MINUTES"), F.col("ins_dt"))
        write_batch_versions(rows.where(late).withColumn("lateness_s", lateness), f"{out_dir}/late", batch_id)
        write_batch_versions(cv.camera_slot_volumes(rows.where(~late), master, minutes), f"{out_dir}/volumes", batch_id)
        write_batch_versions(rows.agg(F.max("ins_dt").alias("loaded")), f"{out_dir}/loaded", batch_id)
        rows.unpersist()

        until = read_landed(spark, f"{out_dir}/loaded", "loaded timestamp_ntz").where(F.col("batch_id") <= batch_id).agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("loaded"))).alias("before"), F.max("loaded").alias("now"))
        closes = F.timestamp_add("MINUTE", F.col("hour") * 60 + F.col("minute"), F.col("date").cast("timestamp_ntz")) + bound
        slots = read_camera_slot_volumes(spark, out_dir, batch_id).join(F.broadcast(until))  # a single row
        write_batch_versions(slots.where((closes < F.col("now")) & (F.col("before").isNull() | (closes >= F.col("before"))))
                             .drop("before", "now"), f"{out_dir}/final", batch_id)

    return [_run(log_stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir), trigger_once)]


def read_camera_slot_volumes(spark, out_dir: str, last_batch: int | None = None) -> DataFrame:
    """Current volumes of every slot, or those up to a batch."""
    sums = read_landed(spark, f"{out_dir}/volumes", "crsrd_id long, cctv_id string, date date, day_type int, hour int, minute int, "
                       "go_trf long, left_trf long")
    if last_batch is not None:
        sums = sums.where(F.col("batch_id") <= last_batch)
    return sums.groupBy(*SLOT_KEYS).agg(F.sum("go_trf").alias("go_trf"), F.sum("left_trf").alias("left_trf"))


# ------------------------------------------------- camera log upsert

def start_camera_log_upsert(log_stream: DataFrame, target_dir: str, checkpoint_dir: str,
                            trigger_once: bool = True) -> list[StreamingQuery]:
    """Merge each micro-batch of loaded readings into the keyed current-log table."""
    q = (log_stream.writeStream
         .foreachBatch(lambda df, b: cl.merge_log_batch(df, target_dir, b))
         .option("checkpointLocation", checkpoint_dir))
    return [_run(q, trigger_once)]


def read_camera_log_upsert(spark, target_dir: str) -> DataFrame:
    return cl.current_log(spark, target_dir).select(
        "cctv_id", "reg_dt", "ins_dt", "go_car", "right_car", "left_car", "versions")


# ------------------------------------------------- direction volumes

HOURLY_KEYS = ["crsrd_id", "dir", "date", "day_type", "hour"]


def start_direction_volumes(counts_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                            trigger_once: bool = True) -> list[StreamingQuery]:
    """Hourly volumes per intersection and direction; unparseable stamps quarantined.

    The feed has no load time, so no lateness bound applies and state is kept
    per (movement, date, hour).
    """
    parsed = dp.parse_direction_counts(counts_stream)
    rejected_q = _run(dp.rejected_counts(parsed).writeStream.format("parquet")
                      .option("path", f"{out_dir}/quarantine")
                      .option("checkpointLocation", f"{checkpoint_dir}/quarantine"), trigger_once)
    hourly = dp.hourly_volumes(dp.accepted_counts(parsed))
    agg_q = _run(hourly.writeStream.outputMode("update")
                 .foreachBatch(lambda df, b: write_batch_versions(df, f"{out_dir}/updates", b))
                 .option("checkpointLocation", f"{checkpoint_dir}/agg"), trigger_once)
    return [rejected_q, agg_q]


def read_direction_volumes(spark, out_dir: str) -> DataFrame:
    landed = read_landed(spark, f"{out_dir}/updates", "crsrd_id long, dir string, date date, day_type int, hour int, volume long")
    return latest_versions(landed, HOURLY_KEYS, ["volume"])


# ------------------------------------------------- reader detections

def _detections(passages_stream: DataFrame) -> DataFrame:
    """Stream rows with a valid detection stamp, typed as the passage table."""
    return ps.typed_passages(passages_stream).where(F.col("detected").isNotNull())


def start_unique_detections(passages_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                            trigger_once: bool = True) -> list[StreamingQuery]:
    """Land each workbook row with a valid detection date once (a row loaded twice is the same row)."""
    rows = ps.typed_passages(passages_stream).where(F.col("now_date").isNotNull())
    q = (rows.writeStream
         .foreachBatch(lambda df, b: land_new_keys(
             df, f"{out_dir}/rows", ["now_date", "src_file", "src_row"], [], "now_date", b))
         .option("checkpointLocation", checkpoint_dir))
    return [_run(q, trigger_once)]


def read_reader_vehicles(spark, out_dir: str) -> DataFrame:
    """Detections and exact distinct vehicles per reader and date from the landed rows."""
    rows = read_landed(spark, f"{out_dir}/rows", "now_date date, rse_id string, obe_id string")
    return rows.groupBy(F.col("now_date").alias("date"), "rse_id").agg(
        F.count(F.lit(1)).alias("passages"), F.count_distinct("obe_id").alias("vehicles"))


def start_section_travel(passages_stream: DataFrame, sections: DataFrame, out_dir: str,
                         checkpoint_dir: str, lateness_minutes: int = 60,
                         window_minutes: int = 15, code: int = ps.KEPT_CODE,
                         trigger_once: bool = True) -> list[StreamingQuery]:
    """Watched-section detections by quarter-hour window, with a lateness bound.

    A row is late when registered more than ``lateness_minutes`` after the end of
    its window, or when its registration does not parse. On-time rows land in
    ``out_dir/rows`` and late rows in the side table ``out_dir/late``, each
    workbook row once (a row loaded twice is the same row).
    """
    rows = ps.label_sections(_detections(passages_stream).where(F.col("error_cd") == code),
                             sections)
    start = _slot_start("detected", window_minutes)
    end = start + F.expr(f"INTERVAL {window_minutes + lateness_minutes} MINUTES")
    marked = (rows.withColumn("window_start", start)
              .withColumn("late", F.col("reg_ts").isNull() | (F.col("reg_ts") > end))
              .select("now_date", "src_file", "src_row", "sect_nm", "window_start", "obe_id",
                      "trvl_tm", "reg_ts", "detected", "late"))
    key = ["now_date", "src_file", "src_row"]

    def land(df: DataFrame, batch_id: int) -> None:
        land_new_keys(df.where(~F.col("late")).drop("late"), f"{out_dir}/rows", key, [],
                      "now_date", batch_id)
        land_new_keys(df.where(F.col("late")).drop("late"), f"{out_dir}/late", key, [],
                      "now_date", batch_id)

    q = marked.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return [_run(q, trigger_once)]


def read_section_travel(spark, out_dir: str) -> DataFrame:
    """Quarter-hour passages, distinct vehicles and mean travel time per section."""
    rows = read_landed(spark, f"{out_dir}/rows", "sect_nm string, window_start timestamp_ntz, obe_id string, trvl_tm double")
    return rows.groupBy("sect_nm", "window_start").agg(
        F.count(F.lit(1)).alias("passages"), F.count_distinct("obe_id").alias("vehicles"),
        F.avg("trvl_tm").alias("mean_tt"))


def start_first_passages(passages_stream: DataFrame, sections: DataFrame, out_dir: str,
                         checkpoint_dir: str, code: int = ps.KEPT_CODE,
                         trigger_once: bool = True) -> list[StreamingQuery]:
    """Emit each vehicle's first passage per date and watched section, never retracted."""
    rows = ps.label_sections(_detections(passages_stream).where(F.col("error_cd") == code),
                             sections)
    kept = rows.select("now_date", "obe_id", "sect_nm", "src_file", "src_row", "trvl_tm")
    q = (kept.writeStream
         .foreachBatch(lambda df, b: land_new_keys(
             df, f"{out_dir}/first", ["now_date", "obe_id", "sect_nm"],
             ["src_file", "src_row"], "now_date", b))
         .option("checkpointLocation", checkpoint_dir))
    return [_run(q, trigger_once)]


def read_first_passages(spark, out_dir: str) -> DataFrame:
    return read_landed(spark, f"{out_dir}/first", "now_date date, obe_id string, sect_nm string, trvl_tm double, src_file string, "
                       "src_row long").drop("batch_id")


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
