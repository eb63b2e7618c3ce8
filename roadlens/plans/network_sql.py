"""Reference SQL (DuckDB dialect) for trips, flows and congestion in the reader network.

Written independently of the Spark code over the raw views ``rse_passages``, ``rse_readers``
and ``rse_sections``, with the reports' default parameters.
"""

_TRIPS = r"""
WITH one_copy AS (
  SELECT DISTINCT ON (src_file, src_row) *,
         try_strptime(CAST(now_colct_ymdhms AS VARCHAR), '%Y%m%d%H%M%S') AS detected,
         try_strptime(CAST(before_colct_ymdhms AS VARCHAR), '%Y%m%d%H%M%S') AS before_detected
  FROM rse_passages
),
kept AS (SELECT * FROM one_copy WHERE before_now_process_error_cd = 1305),
seen AS (
  SELECT obe_id, rse_id AS reader, detected AS seen_at FROM kept
  WHERE obe_id IS NOT NULL AND rse_id IS NOT NULL AND detected IS NOT NULL
  UNION
  SELECT obe_id, before_rse_id, before_detected FROM kept
  WHERE obe_id IS NOT NULL AND before_rse_id IS NOT NULL AND before_detected IS NOT NULL
),
paused AS (
  SELECT *, epoch(seen_at) - epoch(lag(seen_at) OVER (PARTITION BY obe_id ORDER BY seen_at)) AS pause FROM seen
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 1800)
            OVER (PARTITION BY obe_id ORDER BY seen_at RANGE UNBOUNDED PRECEDING) AS trip
  FROM paused
),
bounds AS (SELECT obe_id, trip, min(seen_at) AS started, max(seen_at) AS ended FROM numbered GROUP BY ALL),
trips AS (
  SELECT n.obe_id, b.started, b.ended, min(reader) FILTER (WHERE seen_at = started) AS origin,
         min(reader) FILTER (WHERE seen_at = ended) AS destination, count(*) AS sightings,
         count(DISTINCT reader) AS readers
  FROM numbered n JOIN bounds b ON n.obe_id = b.obe_id AND n.trip = b.trip
  GROUP BY n.obe_id, b.started, b.ended
)
"""

VEHICLE_TRIPS = _TRIPS + "SELECT * FROM trips"

ORIGIN_DESTINATION_FLOWS = _TRIPS + """
SELECT CAST(started AS DATE) AS date, CAST(hour(started) AS INTEGER) AS hour, origin, destination,
       count(*) AS trips, count(DISTINCT obe_id) AS vehicles, avg(epoch(ended) - epoch(started)) AS mean_s
FROM trips GROUP BY ALL
"""

TRIP_FLOW_RELEASE = _TRIPS + """
, t1 AS (
  SELECT t.obe_id, CAST(started AS DATE) AS date, CAST(hour(started) AS INTEGER) AS hour, origin, destination,
         o.road_nm AS origin_road, d.road_nm AS destination_road
  FROM trips t LEFT JOIN rse_readers o ON t.origin = o.rse_id LEFT JOIN rse_readers d ON t.destination = d.rse_id
),
g1 AS (SELECT date, hour, origin, destination, count(*) AS trips, count(DISTINCT obe_id) AS vehicles FROM t1 GROUP BY ALL),
t2 AS (SELECT t1.* FROM t1 JOIN g1 USING (date, hour, origin, destination) WHERE vehicles < 10),
g2 AS (SELECT date, origin, destination, count(*) AS trips, count(DISTINCT obe_id) AS vehicles FROM t2 GROUP BY ALL),
t3 AS (SELECT t2.* FROM t2 JOIN g2 USING (date, origin, destination) WHERE vehicles < 10),
g3 AS (SELECT date, origin_road, destination_road, count(*) AS trips, count(DISTINCT obe_id) AS vehicles FROM t3 GROUP BY ALL),
t4 AS (
  SELECT t3.* FROM t3 JOIN g3 ON t3.date = g3.date AND t3.origin_road IS NOT DISTINCT FROM g3.origin_road
    AND t3.destination_road IS NOT DISTINCT FROM g3.destination_road WHERE vehicles < 10
),
g4 AS (SELECT date, count(*) AS trips, count(DISTINCT obe_id) AS vehicles FROM t4 GROUP BY ALL)
SELECT 1 AS level, date, hour, origin, destination, trips, vehicles FROM g1 WHERE vehicles >= 10
UNION ALL SELECT 2, date, NULL, origin, destination, trips, vehicles FROM g2 WHERE vehicles >= 10
UNION ALL SELECT 3, date, NULL, origin_road, destination_road, trips, vehicles FROM g3 WHERE vehicles >= 10
UNION ALL SELECT 4, date, NULL, NULL, NULL, trips, vehicles FROM g4 WHERE vehicles >= 10
"""

_WATCHED = _TRIPS + """
, times AS (
  SELECT s.sect_nm, detected, before_now_trvl_tm AS t
  FROM kept JOIN (SELECT DISTINCT sect_nm FROM rse_sections) s ON before_rse_id || '-' || rse_id = s.sect_nm
  WHERE detected IS NOT NULL AND before_now_trvl_tm > 0 AND NOT isnan(before_now_trvl_tm)
)
"""

CONGESTION_EPISODES = _WATCHED + """
, ranked AS (
  SELECT sect_nm, t, row_number() OVER (PARTITION BY sect_nm ORDER BY t) AS r, count(*) OVER (PARTITION BY sect_nm) AS n FROM times
),
free AS (SELECT sect_nm, t AS free_s FROM ranked WHERE r = (n + 19) // 20),
quarters AS (
  SELECT sect_nm, time_bucket(INTERVAL 15 MINUTE, detected) AS q, median(t) AS m, count(*) AS n FROM times GROUP BY ALL
),
slow AS (SELECT * FROM quarters JOIN free USING (sect_nm) WHERE m > 2 * free_s),
begun AS (SELECT *, q - lag(q) OVER (PARTITION BY sect_nm ORDER BY q) IS DISTINCT FROM INTERVAL 15 MINUTE AS begins FROM slow),
runs AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY sect_nm ORDER BY q) AS run FROM begun)
SELECT sect_nm, min(q) AS started, max(q) + INTERVAL 15 MINUTE AS ended, CAST(sum(n) AS BIGINT) AS passages, free_s, max(m) / free_s AS worst
FROM runs GROUP BY sect_nm, run, free_s
"""

RETIMING_EFFECT = _WATCHED + """
, sides AS (
  SELECT sect_nm, CAST(CASE WHEN isodow(detected) <= 5 THEN 0 ELSE isodow(detected) - 5 END AS INTEGER) AS day_type,
         CAST(hour(detected) AS INTEGER) AS hour, t, detected >= TIMESTAMP '2025-03-17' AS later
  FROM times
),
pairs AS (
  SELECT b.sect_nm, b.day_type, b.hour, avg(CASE WHEN a.t < b.t THEN 1.0 WHEN a.t = b.t THEN 0.5 ELSE 0.0 END) AS faster
  FROM sides b JOIN sides a USING (sect_nm, day_type, hour) WHERE a.later AND NOT b.later GROUP BY ALL
),
tied AS (
  SELECT sect_nm, day_type, hour, sum(k * k * k - k) AS ties
  FROM (SELECT sect_nm, day_type, hour, t, CAST(count(*) AS DOUBLE) AS k FROM sides GROUP BY ALL) GROUP BY ALL
),
totals AS (
  SELECT sect_nm, day_type, hour, count(*) FILTER (WHERE NOT later) AS before_n, count(*) FILTER (WHERE later) AS after_n,
         median(t) FILTER (WHERE NOT later) AS before_s, median(t) FILTER (WHERE later) AS after_s, CAST(count(*) AS DOUBLE) AS n,
         min(t) < max(t) AS varied
  FROM sides GROUP BY ALL
)
SELECT sect_nm, day_type, hour, before_n, after_n, before_s, after_s, faster,
       CASE WHEN varied THEN (faster - 0.5) * before_n * after_n
                             / sqrt(before_n * after_n / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
FROM totals JOIN pairs USING (sect_nm, day_type, hour) JOIN tied USING (sect_nm, day_type, hour)
"""
