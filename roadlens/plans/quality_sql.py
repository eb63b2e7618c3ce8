"""Reference SQL (DuckDB dialect) for the data-quality and ingest reports."""

_COUNTS = ("go_bike, go_car, go_suv, go_van, go_truck, go_bus, right_bike, right_car, "
           "right_suv, right_van, right_truck, right_bus, left_bike, left_car, left_suv, "
           "left_van, left_truck, left_bus")

CAMERA_MASTER_LOAD = """
SELECT cctv_id, crsrd_id, count(*) OVER (PARTITION BY crsrd_id) AS cameras FROM cctv_master
"""

CAMERA_LOG_INGEST = """
SELECT *, CAST(reg_dt AS DATE) AS reg_date FROM cctv_log
WHERE reg_dt IS NOT NULL AND cctv_id IS NOT NULL
"""

CAMERA_LOG_UPSERT = """
SELECT cctv_id, reg_dt, max(ins_dt) AS ins_dt,
       arg_max(go_car, ins_dt) AS go_car, arg_max(right_car, ins_dt) AS right_car,
       arg_max(left_car, ins_dt) AS left_car, count(*) AS versions
FROM cctv_log WHERE cctv_id IS NOT NULL AND reg_dt IS NOT NULL
GROUP BY cctv_id, reg_dt
"""

CAMERA_LOG_DUPLICATES = f"""
SELECT cctv_id, reg_dt, count(*) AS rows, count(DISTINCT ins_dt) AS loads,
       count(DISTINCT ({_COUNTS})) AS variants
FROM cctv_log GROUP BY cctv_id, reg_dt HAVING count(*) > 1
"""

CAMERA_COMPLETENESS = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(CAST(reg_dt AS DATE)) AS lo, max(CAST(reg_dt AS DATE)) AS hi FROM cctv_log) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
),
intervals AS (
  SELECT cctv_id, CAST(reg_dt AS DATE) AS date, hour(reg_dt) AS h, minute(reg_dt) // 5 AS m5,
         count(*) AS rows,
         bool_and(coalesce({_COUNTS}) IS NULL) AS empty
  FROM cctv_log GROUP BY ALL
),
per_day AS (
  SELECT cctv_id, date, count(*) AS readings, sum(rows) AS rows,
         count(*) FILTER (WHERE empty) AS all_null
  FROM intervals GROUP BY ALL
)
SELECT m.cctv_id, m.crsrd_id, d.date, coalesce(p.readings, 0) AS readings,
       CAST(coalesce(p.rows, 0) AS BIGINT) AS rows, coalesce(p.readings, 0) / 288 AS share,
       coalesce(p.all_null, 0) AS all_null
FROM cctv_master m CROSS JOIN days d
LEFT JOIN per_day p ON p.cctv_id = m.cctv_id AND p.date = d.date
"""

ORPHAN_CAMERA_READINGS = """
SELECT l.cctv_id, count(*) AS rows, min(l.reg_dt) AS first_reg_dt, max(l.reg_dt) AS last_reg_dt,
       upper(trim(l.cctv_id)) IN (SELECT cctv_id FROM cctv_master) AS near_match
FROM cctv_log l WHERE l.cctv_id NOT IN (SELECT cctv_id FROM cctv_master)
GROUP BY l.cctv_id
"""

MEMBERSHIP_AUDIT = r"""
WITH ok_counts AS (
  SELECT DISTINCT crsrd_id FROM traffic_input
  WHERE regexp_full_match(reg_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_cast(reg_dt AS TIMESTAMP) IS NOT NULL AND crsrd_id IS NOT NULL
)
SELECT crsrd_id, count(DISTINCT sa) AS groups, count(*) AS rows,
       count(*) - count(DISTINCT sa) AS repeated,
       crsrd_id IN (SELECT crsrd_id FROM cctv_master) AS in_master,
       crsrd_id IN (SELECT crsrd_id FROM ok_counts) AS has_counts
FROM crsrd_sa GROUP BY crsrd_id
"""
