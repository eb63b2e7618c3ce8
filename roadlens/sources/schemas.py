"""Declared schemas of every input table.

Readers never infer types: columns are selected by name and cast to these types,
so a file with extra columns or another column order still loads correctly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Vehicle classes counted by the intersection cameras, in log column order.
VEHICLE_CLASSES = ("bike", "car", "suv", "van", "truck", "bus")
# Turn directions of the camera log: straight on, right turn and left turn.
TURNS = ("go", "right", "left")
COUNT_COLUMNS = tuple(f"{turn}_{cls}" for turn in TURNS for cls in VEHICLE_CLASSES)

CCTV_LOG = T.StructType(
    [T.StructField("reg_dt", T.TimestampNTZType()), T.StructField("cctv_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [T.StructField("ins_dt", T.TimestampNTZType())]
)

CCTV_MASTER = T.StructType([
    T.StructField("cctv_id", T.StringType()),
    T.StructField("cctv_parent_id", T.StringType()),
    T.StructField("cctv_cam_nm", T.StringType()),
    T.StructField("cctv_ip", T.StringType()),
    T.StructField("cctv_rtsp_url", T.StringType()),
    T.StructField("cctv_rtsp_port", T.IntegerType()),
    T.StructField("cctv_http_port", T.IntegerType()),
    T.StructField("crsrd_id", T.LongType()),
    T.StructField("lght_use_yn", T.StringType()),
    T.StructField("connect_svr", T.IntegerType()),
    T.StructField("etl_type", T.StringType()),
    T.StructField("etl_date", T.StringType()),
])

TRAFFIC_INPUT = T.StructType([
    T.StructField("reg_dt", T.StringType()),
    T.StructField("crsrd_id", T.LongType()),
    T.StructField("dir", T.StringType()),
    T.StructField("trf", T.LongType()),
])

CRSRD_SA = T.StructType([
    T.StructField("crsrd_id", T.LongType()),
    T.StructField("crsrd_nm", T.StringType()),
    T.StructField("sa", T.LongType()),
])

RSE_PASSAGES = T.StructType([
    T.StructField("reg_ymdhms", T.StringType()),
    T.StructField("obe_id", T.StringType()),
    T.StructField("before_rse_id", T.StringType()),
    T.StructField("rse_id", T.StringType()),
    T.StructField("before_colct_ymdhms", T.LongType()),
    T.StructField("now_colct_ymdhms", T.LongType()),
    T.StructField("before_now_trvl_tm", T.DoubleType()),
    T.StructField("before_now_process_error_cd", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_row", T.LongType()),
])

RSE_READERS = T.StructType([
    T.StructField("rse_id", T.StringType()),
    T.StructField("rse_nm", T.StringType()),
    T.StructField("road_nm", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("install_dt", T.TimestampNTZType()),
    T.StructField("use_yn", T.StringType()),
])

RSE_SECTIONS = T.StructType([
    T.StructField("sect_seq", T.IntegerType()),
    T.StructField("sect_nm", T.StringType()),
    T.StructField("before_rse_id", T.StringType()),
    T.StructField("rse_id", T.StringType()),
    T.StructField("length_m", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "cctv_log": CCTV_LOG,
    "cctv_master": CCTV_MASTER,
    "traffic_input": TRAFFIC_INPUT,
    "crsrd_sa": CRSRD_SA,
    "rse_passages": RSE_PASSAGES,
    "rse_readers": RSE_READERS,
    "rse_sections": RSE_SECTIONS,
}
