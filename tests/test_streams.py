"""Streams fed in several micro-batches, stopped and restarted, equal the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from roadlens.operators import camera_volumes as cv
from roadlens.operators import direction_profiles as dp
from roadlens.operators import passages as ps
from roadlens.sources.schemas import TABLE_SCHEMAS
from roadlens.sources.tables import read_table
from roadlens.streaming import jobs
from tests.conftest import data_dir
from tests.support import close, rows

BASE = "odd"


def _split(table_name: str, order: list[str], parts: int, folder: str) -> list[str]:
    """Write the table as ``parts`` files in ``order`` (the feed's arrival order)."""
    table = pq.read_table(os.path.join(data_dir(BASE), f"{table_name}.parquet"))
    table = table.take(pc.sort_indices(table, [(c, "ascending") for c in order],
                                       null_placement="at_start"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _feed(spark, table_name, order, scratch):
    """Files of the table in arrival order, staged for a stream in two deliveries."""
    staged = os.path.join(scratch, "staged")
    source = os.path.join(scratch, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split(table_name, order, 4, staged)

    def deliver(paths):
        for p in paths:
            os.link(p, os.path.join(source, os.path.basename(p)))

    stream = (spark.readStream.schema(TABLE_SCHEMAS[table_name])
              .option("maxFilesPerTrigger", "1").parquet(source))
    return stream, files, deliver


def _run_twice(start, stream, files, deliver):
    """First half of the feed, stop; then the rest, resuming from the checkpoint."""
    deliver(files[:2])
    jobs.await_all(start(stream))
    deliver(files[2:])
    jobs.await_all(start(stream))


def _same(got, want, keys):
    columns = list(want.columns)
    g, w = rows(got.toPandas()[columns], keys + [c for c in columns if c not in keys]), \
        rows(want.toPandas()[columns], keys + [c for c in columns if c not in keys])
    assert len(g) == len(w)
    assert all(close(a, b) for a, b in zip(g, w))


def test_camera_slot_volumes_stream(spark, scratch_dir):
    stream, files, deliver = _feed(spark, "cctv_log", ["ins_dt"], scratch_dir)
    # Made up for the test: the first reading's clock runs ten days ahead.
    first = pq.read_table(files[0])
    ahead = pc.add(first["reg_dt"].slice(0, 1), dt.timedelta(days=10)).cast(first["reg_dt"].type)
    changed = pa.chunked_array([*ahead.chunks, *first["reg_dt"].slice(1).chunks])
    pq.write_table(first.set_column(first.column_names.index("reg_dt"), "reg_dt", changed), files[0])
    os.utime(files[0], (1_700_000_000, 1_700_000_000))  # still the first to arrive
    master = read_table(spark, data_dir(BASE), "cctv_master")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _run_twice(lambda s: jobs.start_camera_slot_volumes(s, master, out, ckpt),
               stream, files, deliver)
    log = spark.read.schema(TABLE_SCHEMAS["cctv_log"]).parquet(*files)
    slot_end = F.make_timestamp_ntz(F.year("reg_dt"), F.month("reg_dt"), F.dayofmonth("reg_dt"),
                                    F.hour("reg_dt"), (F.floor(F.minute("reg_dt") / 30) * 30)
                                    .cast("int"), F.lit(0)) + F.expr("INTERVAL 30 MINUTES")
    late = F.col("ins_dt") > slot_end + F.expr("INTERVAL 2 HOURS")
    want = cv.camera_slot_volumes(log.where(~late), master)
    current = jobs.read_camera_slot_volumes(spark, out)
    _same(current, want, ["cctv_id", "date", "hour", "minute"])
    assert spark.read.parquet(f"{out}/late").count() == log.where(late).count()
    # Slots that can't change any more were emitted once, with their final values.
    final = spark.read.parquet(f"{out}/final")
    keys = ["cctv_id", "date", "hour", "minute"]
    assert final.count() > 0 and final.count() == final.select(*keys).distinct().count()
    assert final.join(current, [*keys, "go_trf", "left_trf"], "left_anti").count() == 0


def test_direction_volumes_stream(spark, scratch_dir):
    stream, files, deliver = _feed(spark, "traffic_input", ["crsrd_id"], scratch_dir)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _run_twice(lambda s: jobs.start_direction_volumes(s, out, ckpt), stream, files, deliver)
    raw = read_table(spark, data_dir(BASE), "traffic_input")
    want = dp.hourly_volumes(dp.accepted_counts(dp.parse_direction_counts(raw)))
    _same(jobs.read_direction_volumes(spark, out), want, ["crsrd_id", "dir", "date", "hour"])
    rejected = dp.rejected_counts(dp.parse_direction_counts(raw)).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected


def test_section_travel_stream(spark, scratch_dir):
    stream, files, deliver = _feed(spark, "rse_passages", ["src_file", "src_row"], scratch_dir)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    sections = read_table(spark, data_dir(BASE), "rse_sections")
    _run_twice(lambda s: jobs.start_section_travel(s, sections, out, ckpt), stream, files, deliver)
    whole = ps.passage_table(read_table(spark, data_dir(BASE), "rse_passages")).where(
        F.col("detected").isNotNull() & (F.col("error_cd") == 1305))
    labelled = ps.label_sections(whole, sections)
    start = F.make_timestamp_ntz(F.year("detected"), F.month("detected"),
                                 F.dayofmonth("detected"), F.hour("detected"),
                                 (F.floor(F.minute("detected") / 15) * 15).cast("int"), F.lit(0))
    end = start + F.expr("INTERVAL 75 MINUTES")
    late = F.col("reg_ts").isNull() | (F.col("reg_ts") > end)
    want = (labelled.withColumn("window_start", start).where(~late)
            .groupBy("sect_nm", "window_start")
            .agg(F.count(F.lit(1)).alias("passages"),
                 F.count_distinct("obe_id").alias("vehicles"), F.avg("trvl_tm").alias("mean_tt")))
    _same(jobs.read_section_travel(spark, out), want, ["sect_nm", "window_start"])
    assert spark.read.parquet(f"{out}/late").count() == labelled.where(late).count()


@pytest.mark.parametrize("kind", ["first", "readers"])
def test_detection_streams(spark, scratch_dir, kind):
    stream, files, deliver = _feed(spark, "rse_passages", ["src_file", "src_row"], scratch_dir)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    sections = read_table(spark, data_dir(BASE), "rse_sections")
    whole = ps.passage_table(read_table(spark, data_dir(BASE), "rse_passages")).where(
        F.col("detected").isNotNull())
    if kind == "first":
        _run_twice(lambda s: jobs.start_first_passages(s, sections, out, ckpt),
                   stream, files, deliver)
        want = ps.first_passages(ps.label_sections(whole.where(F.col("error_cd") == 1305),
                                                   sections)).drop("sect_seq")
        _same(jobs.read_first_passages(spark, out), want, ["now_date", "obe_id", "sect_nm"])
    else:
        _run_twice(lambda s: jobs.start_unique_detections(s, out, ckpt), stream, files, deliver)
        want = whole.groupBy(F.col("now_date").alias("date"), "rse_id").agg(
            F.count(F.lit(1)).alias("passages"), F.count_distinct("obe_id").alias("vehicles"))
        _same(jobs.read_reader_vehicles(spark, out), want, ["date", "rse_id"])


def test_streams_without_kept_rows_give_empty_tables(spark, scratch_dir):
    sections = read_table(spark, data_dir(BASE), "rse_sections")
    source = f"{scratch_dir}/source"
    whole = read_table(spark, data_dir(BASE), "rse_passages")
    whole.limit(5).withColumn("now_colct_ymdhms", F.lit(None).cast("long")).write.parquet(source)
    stream = spark.readStream.schema(TABLE_SCHEMAS["rse_passages"]).parquet(source)
    out = f"{scratch_dir}/out"
    jobs.await_all([*jobs.start_section_travel(stream, sections, f"{out}/a", f"{out}/ckpt_a"),
                    *jobs.start_first_passages(stream, sections, f"{out}/b", f"{out}/ckpt_b"),
                    *jobs.start_unique_detections(stream, f"{out}/c", f"{out}/ckpt_c")])
    assert jobs.read_section_travel(spark, f"{out}/a").count() == 0
    assert jobs.read_first_passages(spark, f"{out}/b").count() == 0
    assert jobs.read_reader_vehicles(spark, f"{out}/c").count() == 0
    assert jobs.read_reader_vehicles(spark, f"{out}/never").count() == 0
