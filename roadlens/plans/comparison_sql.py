"""Reference SQL (DuckDB dialect) for the reports that compare counts and plans.

Written independently of the Spark code over the raw tables, with the reports' default
parameters. It starts from the common table expressions of the intersection and group SQL.
"""

from roadlens.plans.group_sql import _COUNTS
from roadlens.plans.intersection_sql import _CAMERA_SLOTS, CAMERA_SLOT_VOLUMES

_NETWORK = _COUNTS + """
, v AS (SELECT crsrd_id, date, day_type, hour, CAST(sum(volume) AS BIGINT) AS volume FROM hourly GROUP BY ALL)
"""

COUNT_SOURCE_COMPARISON = f"""
WITH cam AS (
  SELECT crsrd_id, date, hour, CAST(sum(go_trf + left_trf) AS BIGINT) AS camera_volume FROM ({CAMERA_SLOT_VOLUMES}) GROUP BY ALL
),
directions AS ({_NETWORK} SELECT * FROM v),
both_sources AS (
  SELECT coalesce(c.crsrd_id, d.crsrd_id) AS crsrd_id, coalesce(c.date, d.date) AS date, coalesce(c.hour, d.hour) AS hour,
         camera_volume, d.volume AS direction_volume, camera_volume / CAST(nullif(d.volume, 0) AS DOUBLE) AS ratio
  FROM cam c FULL JOIN directions d ON c.crsrd_id = d.crsrd_id AND c.date = d.date AND c.hour = d.hour
)
SELECT *, median(ratio) OVER (PARTITION BY crsrd_id) AS usual_ratio FROM both_sources
"""

HOLIDAY_LIKE_DATES = _NETWORK + """
, typical AS (
  SELECT a.crsrd_id, a.date, a.day_type, a.hour, a.volume, b.day_type AS kind, avg(b.volume) AS typical
  FROM v a JOIN v b ON a.crsrd_id = b.crsrd_id AND a.hour = b.hour AND a.date <> b.date GROUP BY ALL
),
whole AS (SELECT *, count(*) OVER (PARTITION BY crsrd_id, date, hour) AS kinds FROM typical),
gaps AS (
  SELECT crsrd_id, date, day_type, kind, avg(abs(volume - typical)) AS gap, CAST(count(*) AS INTEGER) AS hours
  FROM whole WHERE kinds = 3 GROUP BY ALL
),
near AS (SELECT *, min(gap) OVER (PARTITION BY crsrd_id, date) AS least FROM gaps),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY crsrd_id, date ORDER BY gap - least >= 1e-9, kind <> day_type, kind) AS place FROM near
)
SELECT p.crsrd_id, p.date, p.day_type, p.kind AS like_type, o.gap AS own_gap, p.gap AS like_gap, p.hours
FROM picked p JOIN gaps o ON o.crsrd_id = p.crsrd_id AND o.date = p.date AND o.kind = p.day_type WHERE place = 1
"""

INTERSECTION_GROUP_FIT = _COUNTS + """
, ids AS (SELECT DISTINCT crsrd_id FROM hourly),
cells AS (
  SELECT i.crsrd_id, g.day_type, g.hour, coalesce(sum(x.mean_trf), 0.0) AS volume
  FROM ids i CROSS JOIN grid g LEFT JOIN means x ON x.crsrd_id = i.crsrd_id AND x.day_type = g.day_type AND x.hour = g.hour
  GROUP BY ALL
),
profiles AS (
  SELECT crsrd_id, day_type, hour, volume / total AS p
  FROM (SELECT *, sum(volume) OVER (PARTITION BY crsrd_id) AS total FROM cells) WHERE total > 0
),
others AS (
  SELECT i.crsrd_id, m.sa, p.day_type, p.hour, avg(p.p) AS g
  FROM (SELECT DISTINCT crsrd_id FROM profiles) i JOIN pairs m ON m.crsrd_id <> i.crsrd_id JOIN profiles p ON p.crsrd_id = m.crsrd_id
  GROUP BY ALL
),
far AS (
  SELECT crsrd_id, o.sa, sqrt(sum((p - g) * (p - g))) AS distance FROM others o JOIN profiles USING (crsrd_id, day_type, hour) GROUP BY ALL
),
best AS (
  SELECT * FROM (SELECT *, min(distance) OVER (PARTITION BY crsrd_id) AS least FROM far) WHERE distance < least + 1e-9
  QUALIFY row_number() OVER (PARTITION BY crsrd_id ORDER BY sa) = 1
)
SELECT i.crsrd_id, b.sa AS best_sa, b.distance,
       CASE WHEN b.sa IS NOT NULL THEN EXISTS (SELECT 1 FROM pairs m WHERE m.crsrd_id = i.crsrd_id AND m.sa = b.sa) END AS member
FROM (SELECT DISTINCT crsrd_id FROM profiles) i LEFT JOIN best b USING (crsrd_id)
"""

LATEST_WEEK_PLAN_FIT = _CAMERA_SLOTS + """
, cut AS (SELECT max(date) - 7 AS last_old FROM totals),
bounds AS (
  SELECT crsrd_id, day_type, min(total_trf) AS lo, max(total_trf) AS hi FROM totals, cut WHERE date <= last_old GROUP BY ALL
),
points AS (
  SELECT crsrd_id, date, hour, minute, cctv_id || movement AS place, share AS x FROM shares
  UNION ALL
  SELECT t.crsrd_id, date, hour, minute, 'total', CASE WHEN hi > lo THEN (total_trf - lo) / (hi - lo) ELSE 0.0 END
  FROM totals t LEFT JOIN bounds b ON t.crsrd_id = b.crsrd_id AND t.day_type = b.day_type
),
old AS (
  SELECT t.*, CAST(floor(4 * (row_number() OVER w - 1) / count(*) OVER (PARTITION BY crsrd_id, day_type)) AS INTEGER) AS label
  FROM totals t, cut WHERE date <= last_old WINDOW w AS (PARTITION BY crsrd_id, day_type ORDER BY total_trf, date, hour, minute)
),
centres AS (
  SELECT crsrd_id, day_type, label, place, avg(x) AS c FROM old JOIN points USING (crsrd_id, date, hour, minute) GROUP BY ALL
),
recent AS (SELECT t.* FROM totals t, cut WHERE date > last_old),
far AS (
  SELECT n.crsrd_id, n.date, n.hour, n.minute, c.label, sqrt(sum((x - c) * (x - c))) AS distance
  FROM recent n JOIN points p USING (crsrd_id, date, hour, minute)
  JOIN centres c ON c.crsrd_id = n.crsrd_id AND c.day_type = n.day_type AND c.place = p.place GROUP BY ALL
),
fit AS (
  SELECT * FROM (SELECT *, min(distance) OVER (PARTITION BY crsrd_id, date, hour, minute) AS least FROM far) WHERE distance < least + 1e-9
  QUALIFY row_number() OVER (PARTITION BY crsrd_id, date, hour, minute ORDER BY label) = 1
),
held AS (SELECT crsrd_id, day_type, hour, minute, label, count(*) AS n, min(date) AS since FROM old GROUP BY ALL),
planned AS (
  SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY crsrd_id, day_type, hour, minute ORDER BY n DESC, since) = 1
)
SELECT r.crsrd_id, r.date, r.day_type, r.hour, r.minute, f.label AS best, f.distance, p.label AS planned
FROM recent r LEFT JOIN fit f USING (crsrd_id, date, hour, minute)
LEFT JOIN planned p ON p.crsrd_id = r.crsrd_id AND p.day_type = r.day_type AND p.hour = r.hour AND p.minute = r.minute
"""
