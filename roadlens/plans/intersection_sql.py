"""Reference SQL (DuckDB dialect) for the intersection reports.

Each constant computes one report from the raw tables registered as views
(``cctv_log``, ``cctv_master``), written independently of the Spark code so
tests can compare the two. Parameters are the reports' defaults.
"""

# Camera rows reduced to (camera, half-hour) through and left volumes.
_CAMERA_SLOTS = """
WITH log_rows AS (
  SELECT cctv_id, CAST(reg_dt AS DATE) AS date, CAST(hour(reg_dt) AS INTEGER) AS hour,
         CAST(floor(minute(reg_dt) / 30) * 30 AS INTEGER) AS minute,
         coalesce(go_bike, 0) + coalesce(go_car, 0) + coalesce(go_suv, 0) + coalesce(go_van, 0)
         + coalesce(go_truck, 0) + coalesce(go_bus, 0) + coalesce(right_bike, 0)
         + coalesce(right_car, 0) + coalesce(right_suv, 0) + coalesce(right_van, 0)
         + coalesce(right_truck, 0) + coalesce(right_bus, 0) AS go,
         coalesce(left_bike, 0) + coalesce(left_car, 0) + coalesce(left_suv, 0)
         + coalesce(left_van, 0) + coalesce(left_truck, 0) + coalesce(left_bus, 0) AS lft
  FROM cctv_log
),
vol AS (
  SELECT m.crsrd_id, r.cctv_id, r.date,
         CAST(CASE WHEN isodow(r.date) <= 5 THEN 0 ELSE isodow(r.date) - 5 END AS INTEGER) AS day_type,
         r.hour, r.minute, CAST(sum(r.go) AS BIGINT) AS go_trf, CAST(sum(r.lft) AS BIGINT) AS left_trf
  FROM log_rows r JOIN cctv_master m ON r.cctv_id = m.cctv_id
  GROUP BY m.crsrd_id, r.cctv_id, r.date, r.hour, r.minute
),
slots AS (SELECT DISTINCT crsrd_id, date, day_type, hour, minute FROM vol),
cams AS (
  SELECT cctv_id, crsrd_id, cctv_id = max(cctv_id) OVER (PARTITION BY crsrd_id) AS last_cam
  FROM cctv_master
),
aligned AS (
  SELECT s.crsrd_id, c.cctv_id, mv.movement, mv.mv_pos, s.date, s.day_type, s.hour, s.minute,
         CASE WHEN mv.movement = 'GO' THEN v.go_trf ELSE v.left_trf END AS volume,
         c.last_cam AND mv.movement = 'LEFT' AS last_left
  FROM slots s JOIN cams c ON s.crsrd_id = c.crsrd_id
  CROSS JOIN (VALUES ('GO', 0), ('LEFT', 1)) mv(movement, mv_pos)
  LEFT JOIN vol v ON v.cctv_id = c.cctv_id AND v.date = s.date AND v.hour = s.hour
                 AND v.minute = s.minute
),
imputed AS (
  SELECT *, coalesce(CAST(volume AS DOUBLE),
                     avg(volume) OVER (PARTITION BY cctv_id, movement ORDER BY date, hour, minute
                                       ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING),
                     0.0) AS filled
  FROM aligned
),
totals AS (
  SELECT crsrd_id, date, day_type, hour, minute,
         list_reduce(list(filled ORDER BY cctv_id, mv_pos), lambda a, b: a + b) AS total_trf
  FROM imputed GROUP BY ALL
  HAVING list_reduce(list(filled ORDER BY cctv_id, mv_pos), lambda a, b: a + b) > 0
),
scaled AS (
  SELECT *, CASE WHEN max(total_trf) OVER g > min(total_trf) OVER g
                 THEN (total_trf - min(total_trf) OVER g) / (max(total_trf) OVER g - min(total_trf) OVER g)
                 ELSE 0.0 END AS scaled
  FROM totals WINDOW g AS (PARTITION BY crsrd_id, day_type)
),
shares AS (
  SELECT i.*, t.total_trf, i.filled / t.total_trf AS share
  FROM imputed i JOIN totals t USING (crsrd_id, date, hour, minute)
),
ranked AS (
  SELECT *, CAST(floor(4 * (row_number() OVER w - 1) / count(*) OVER (PARTITION BY crsrd_id, day_type)) AS INTEGER) AS label
  FROM scaled WINDOW w AS (PARTITION BY crsrd_id, day_type ORDER BY total_trf, date, hour, minute)
),
vote AS (
  SELECT crsrd_id, day_type, hour, minute, label, count(*) AS votes, min(date) AS first_date
  FROM ranked GROUP BY ALL
),
modal AS (
  SELECT crsrd_id, day_type, hour, minute,
         arg_max(label, votes * 100000 - (first_date - DATE '1970-01-01')) AS tod,
         max(votes) AS votes, sum(votes) AS dates
  FROM vote GROUP BY ALL
)
"""

CAMERA_SLOT_VOLUMES = _CAMERA_SLOTS + """
SELECT crsrd_id, cctv_id, date, day_type, hour, minute, go_trf, left_trf FROM vol
"""

OBSERVED_SLOTS = _CAMERA_SLOTS + "SELECT * FROM slots"

ALIGNED_MOVEMENTS = _CAMERA_SLOTS + """
SELECT crsrd_id, cctv_id, movement, date, day_type, hour, minute, volume FROM aligned
"""

IMPUTED_MOVEMENTS = _CAMERA_SLOTS + """
SELECT crsrd_id, cctv_id, movement, date, day_type, hour, minute, filled,
       volume IS NULL AS imputed
FROM imputed
"""

INTERSECTION_SLOT_TOTALS = _CAMERA_SLOTS + "SELECT * FROM totals"

# Total that leaves out the LEFT movement of each intersection's greatest camera id.
INTERSECTION_SLOT_TOTALS_LEGACY = _CAMERA_SLOTS + """
SELECT crsrd_id, date, day_type, hour, minute,
       list_reduce(list(CASE WHEN last_left THEN 0.0 ELSE filled END ORDER BY cctv_id, mv_pos),
                   lambda a, b: a + b) AS total_trf
FROM imputed GROUP BY ALL
HAVING list_reduce(list(CASE WHEN last_left THEN 0.0 ELSE filled END ORDER BY cctv_id, mv_pos),
                   lambda a, b: a + b) > 0
"""

MOVEMENT_SHARES = _CAMERA_SLOTS + """
SELECT crsrd_id, date, hour, minute, cctv_id, movement, share FROM shares
"""

SCALED_SLOT_TOTALS = _CAMERA_SLOTS + """
SELECT crsrd_id, date, day_type, hour, minute, scaled FROM scaled
"""

INTERSECTION_FEATURE_VECTORS = _CAMERA_SLOTS + """
SELECT s.crsrd_id, s.date, s.day_type, s.hour, s.minute, s.total_trf,
       list_append(list(sh.share ORDER BY sh.cctv_id, sh.mv_pos), s.scaled) AS features
FROM scaled s JOIN shares sh USING (crsrd_id, date, hour, minute)
GROUP BY s.crsrd_id, s.date, s.day_type, s.hour, s.minute, s.total_trf, s.scaled
"""

MODAL_PLAN_VOTE = _CAMERA_SLOTS + "SELECT * FROM modal"

PLAN_TURNING_RATES = _CAMERA_SLOTS + """
SELECT r.crsrd_id, r.day_type, r.label AS tod, i.cctv_id, i.movement,
       round_even(avg(i.filled) / avg(r.total_trf) * 100, 0) / 100 AS rate,
       avg(r.total_trf) AS total_trf
FROM ranked r JOIN imputed i USING (crsrd_id, date, hour, minute)
GROUP BY r.crsrd_id, r.day_type, r.label, i.cctv_id, i.movement
"""

# The numbers of the wide profile files: rates from the second column on, then the total.
PLAN_PROFILE_FILES = f"""
WITH rates AS ({PLAN_TURNING_RATES})
SELECT crsrd_id, day_type, tod, cctv_id || '_' || movement || '_RATE' AS header, rate AS value,
       CAST(1 + row_number() OVER (PARTITION BY crsrd_id, day_type, tod ORDER BY cctv_id, movement) AS INTEGER) AS position
FROM rates
UNION ALL
SELECT crsrd_id, day_type, tod, 'TOTAL_TRF', any_value(total_trf), CAST(2 + count(*) AS INTEGER) FROM rates GROUP BY ALL
"""

INTERSECTION_SILHOUETTE = _CAMERA_SLOTS + """
, vec AS (
  SELECT s.crsrd_id, s.day_type, s.date, s.hour, s.minute, r.label,
         list_append(list(sh.share ORDER BY sh.cctv_id, sh.mv_pos), s.scaled) AS f
  FROM scaled s JOIN shares sh USING (crsrd_id, date, hour, minute)
  JOIN ranked r USING (crsrd_id, date, hour, minute)
  GROUP BY s.crsrd_id, s.day_type, s.date, s.hour, s.minute, r.label, s.scaled
),
sizes AS (SELECT crsrd_id, day_type, label, count(*) AS n FROM vec GROUP BY ALL),
mean_d AS (
  SELECT a.crsrd_id, a.day_type, a.date, a.hour, a.minute, a.label AS own, b.label AS other,
         sum(list_distance(a.f, b.f)) AS d
  FROM vec a JOIN vec b ON a.crsrd_id = b.crsrd_id AND a.day_type = b.day_type
  GROUP BY ALL
),
ab AS (
  SELECT m.crsrd_id, m.day_type, m.date, m.hour, m.minute,
         max(CASE WHEN m.own = m.other THEN m.d / nullif(z.n - 1, 0) END) AS a,
         min(CASE WHEN m.own <> m.other THEN m.d / z.n END) AS b,
         max(CASE WHEN m.own = m.other THEN z.n END) AS own_n
  FROM mean_d m JOIN sizes z ON z.crsrd_id = m.crsrd_id AND z.day_type = m.day_type AND z.label = m.other
  GROUP BY ALL
)
SELECT crsrd_id, day_type, count(*) AS n,
       CAST((SELECT count(*) FROM sizes z WHERE z.crsrd_id = ab.crsrd_id AND z.day_type = ab.day_type) AS INTEGER) AS labels,
       CASE WHEN count(b) = 0 THEN NULL ELSE
         avg(CASE WHEN own_n <= 1 OR greatest(a, b) = 0 THEN 0.0
                  ELSE (b - a) / greatest(a, b) END) END AS score
FROM ab GROUP BY crsrd_id, day_type
"""

TOD_PLAN_INTERVALS = _CAMERA_SLOTS + """
, t AS (
  SELECT crsrd_id, day_type, tod, hour * 60 + minute AS m,
         lag(hour * 60 + minute) OVER w AS pm, lag(tod) OVER w AS ptod
  FROM modal WINDOW w AS (PARTITION BY crsrd_id, day_type ORDER BY hour * 60 + minute)
),
r AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR pm <> m - 30 OR ptod <> tod THEN 1 ELSE 0 END)
              OVER (PARTITION BY crsrd_id, day_type ORDER BY m ROWS UNBOUNDED PRECEDING) AS run
  FROM t
)
SELECT crsrd_id, day_type,
       CAST(floor(min(m) / 60) * 100 + min(m) % 60 AS INTEGER) AS start_hhmm,
       CAST(floor((max(m) + 30) / 60) * 100 + (max(m) + 30) % 60 AS INTEGER) AS end_hhmm,
       any_value(tod) AS tod, CAST(count(*) AS INTEGER) AS slots
FROM r GROUP BY crsrd_id, day_type, run
"""
