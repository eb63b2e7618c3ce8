"""Reference SQL (DuckDB dialect) for count sheets, estimates of silent cameras and forecasts.

Written independently of the Spark code over the raw tables, with the reports' default
parameters. It starts from the common table expressions of the intersection and group SQL.
"""

from roadlens.plans.group_sql import _COUNTS
from roadlens.plans.intersection_sql import _CAMERA_SLOTS

TURNING_COUNT_REPORT = """
WITH turns AS (
  SELECT m.crsrd_id, l.cctv_id, CAST(reg_dt AS DATE) AS date, hour(reg_dt) * 4 + minute(reg_dt) // 15 AS quarter, t.turn,
         coalesce(CASE t.turn WHEN 'go' THEN list_sum([go_bike, go_car, go_suv, go_van, go_truck, go_bus])
           WHEN 'right' THEN list_sum([right_bike, right_car, right_suv, right_van, right_truck, right_bus])
           ELSE list_sum([left_bike, left_car, left_suv, left_van, left_truck, left_bus]) END, 0) AS vehicles,
         coalesce(CASE t.turn WHEN 'go' THEN list_sum([go_truck, go_bus]) WHEN 'right' THEN list_sum([right_truck, right_bus])
           ELSE list_sum([left_truck, left_bus]) END, 0) AS heavy
  FROM cctv_log l JOIN cctv_master m USING (cctv_id) CROSS JOIN (VALUES ('go'), ('right'), ('left')) t(turn)
),
quarters AS (SELECT crsrd_id, date, quarter, sum(vehicles) AS volume FROM turns GROUP BY ALL),
hours AS (
  SELECT crsrd_id, date, first, sum(volume) AS hour_volume, max(volume) AS peak
  FROM quarters JOIN range(0, 93) r(first) ON quarter BETWEEN first AND first + 3 GROUP BY ALL
),
best AS (
  SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY crsrd_id, date ORDER BY hour_volume DESC, first) = 1
)
SELECT b.crsrd_id, b.date, CAST(b.date AS TIMESTAMP) + to_minutes(15 * b.first) AS started, m.cctv_id, k.turn,
       CAST(coalesce(sum(t.vehicles), 0) AS BIGINT) AS vehicles, CAST(coalesce(sum(t.heavy), 0) AS BIGINT) AS heavy,
       CAST(b.hour_volume AS BIGINT) AS hour_volume, CAST(b.hour_volume AS DOUBLE) / CAST(4 * b.peak AS DOUBLE) AS peak_factor
FROM best b JOIN cctv_master m USING (crsrd_id) CROSS JOIN (VALUES ('go'), ('right'), ('left')) k(turn)
LEFT JOIN turns t ON t.cctv_id = m.cctv_id AND t.date = b.date AND t.turn = k.turn AND t.quarter BETWEEN b.first AND b.first + 3
WHERE b.hour_volume > 0 GROUP BY ALL
"""

SILENT_CAMERA_ESTIMATES = _CAMERA_SLOTS + """
, places AS (SELECT cctv_id, row_number() OVER (PARTITION BY crsrd_id ORDER BY cctv_id) - 1 AS place FROM cctv_master),
masked AS (
  SELECT a.*, CASE WHEN (a.date - DATE '1970-01-01' + p.place) % 5 <> 0 THEN volume END AS known
  FROM aligned a JOIN places p USING (cctv_id)
),
means AS (
  SELECT *, avg(known) OVER (PARTITION BY cctv_id, movement, day_type, hour, minute) AS usual,
         avg(known) OVER (PARTITION BY cctv_id, movement, hour, minute) AS any_day,
         coalesce(avg(known) OVER (PARTITION BY cctv_id, movement ORDER BY date, hour, minute
                                   ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING), 0.0) AS moving_mean
  FROM masked
),
busy AS (
  SELECT crsrd_id, date, hour, minute,
         (coalesce(sum(known), 0) + 20.0) / (coalesce(sum(CASE WHEN known IS NOT NULL THEN usual END), 0) + 20.0) AS busy
  FROM means GROUP BY ALL
)
SELECT crsrd_id, cctv_id, movement, date, hour, minute, volume, moving_mean,
       greatest(coalesce(coalesce(usual, any_day) * busy, moving_mean), 0.0) AS estimate
FROM means JOIN busy USING (crsrd_id, date, hour, minute) WHERE known IS NULL
"""

VOLUME_FORECAST = _COUNTS + """
, v AS (SELECT crsrd_id, date, day_type, hour, CAST(sum(volume) AS BIGINT) AS volume FROM hourly GROUP BY ALL),
ends AS (SELECT CAST(max(date) - d AS DATE) AS until FROM v, (VALUES (0), (7)) x(d) GROUP BY d),
days AS (
  SELECT i.crsrd_id, e.until, CAST(e.until + d AS DATE) AS date, CAST(h AS INTEGER) AS hour,
         greatest(isodow(CAST(e.until + d AS DATE)) - 5, 0) AS day_type
  FROM (SELECT DISTINCT crsrd_id FROM v) i, ends e, (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS d), range(0, 24) r(h)
),
past AS (SELECT v.*, e.until, power(0.8, (e.until - v.date) // 7) AS weight FROM v JOIN ends e ON v.date <= e.until),
weighted AS (
  SELECT d.crsrd_id, d.date, d.hour, p.volume, p.weight * CASE WHEN isodow(p.date) = isodow(d.date) THEN 3 ELSE 1 END AS weight
  FROM days d JOIN past p USING (crsrd_id, until, day_type, hour)
),
near AS (SELECT crsrd_id, date, hour, sum(weight * volume) / sum(weight) AS mean FROM weighted GROUP BY ALL),
by_hour AS (SELECT crsrd_id, until, hour, sum(weight * volume) / sum(weight) AS mean FROM past GROUP BY ALL),
overall AS (SELECT crsrd_id, until, sum(weight * volume) / sum(weight) AS mean FROM past GROUP BY ALL)
SELECT d.crsrd_id, d.date, d.hour, v.volume, coalesce(n.mean, h.mean, o.mean) AS forecast
FROM days d LEFT JOIN near n USING (crsrd_id, date, hour) LEFT JOIN by_hour h USING (crsrd_id, until, hour)
LEFT JOIN overall o USING (crsrd_id, until) LEFT JOIN v ON v.crsrd_id = d.crsrd_id AND v.date = d.date AND v.hour = d.hour
"""
