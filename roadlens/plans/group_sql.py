"""Reference SQL (DuckDB dialect) for the group-plan reports up to the slot vectors.

Written independently of the Spark code over the raw views ``traffic_input`` and
``crsrd_sa``. Model fits (PCA, clustering) are checked by property tests instead.
"""

_COUNTS = r"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(reg_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_cast(reg_dt AS TIMESTAMP) END AS ts
  FROM traffic_input
),
accepted AS (
  SELECT ts, crsrd_id, dir, trf, CAST(ts AS DATE) AS date,
         CAST(CASE WHEN isodow(ts) <= 5 THEN 0 ELSE isodow(ts) - 5 END AS INTEGER) AS day_type,
         CAST(hour(ts) AS INTEGER) AS hour
  FROM parsed WHERE ts IS NOT NULL
),
hourly AS (
  SELECT crsrd_id, dir, date, day_type, hour, CAST(sum(coalesce(trf, 0)) AS BIGINT) AS volume
  FROM accepted WHERE crsrd_id IS NOT NULL AND dir IS NOT NULL GROUP BY ALL
),
pairs AS (SELECT DISTINCT sa, crsrd_id FROM crsrd_sa),
moves AS (
  SELECT DISTINCT p.sa, h.crsrd_id, h.dir FROM hourly h JOIN pairs p ON p.crsrd_id = h.crsrd_id
),
grid AS (
  SELECT CAST(d AS INTEGER) AS day_type, CAST(h AS INTEGER) AS hour
  FROM range(3) t(d), range(24) u(h)
),
means AS (
  SELECT crsrd_id, dir, day_type, hour, avg(volume) AS mean_trf FROM hourly GROUP BY ALL
),
profile AS (
  SELECT m.sa, m.crsrd_id, m.dir, CAST(m.crsrd_id AS VARCHAR) || '-' || m.dir AS movement,
         g.day_type, g.hour, coalesce(x.mean_trf, 0.0) AS mean_trf
  FROM moves m CROSS JOIN grid g
  LEFT JOIN means x ON x.crsrd_id = m.crsrd_id AND x.dir = m.dir AND x.day_type = g.day_type
                   AND x.hour = g.hour
),
slots AS (
  SELECT sa, day_type, hour,
         list_reduce(list(mean_trf ORDER BY crsrd_id, dir), lambda a, b: a + b) AS slot_total
  FROM profile GROUP BY ALL
),
shares AS (
  SELECT *, coalesce(slot_total / nullif(sum(slot_total) OVER (PARTITION BY sa), 0), 0.0) AS total_share
  FROM slots
)
"""

DIRECTION_COUNTS_INGEST = _COUNTS + "SELECT * FROM accepted"

DIRECTION_COUNTS_REJECTS = _COUNTS + """
SELECT reg_dt, crsrd_id, dir, trf,
       CASE WHEN reg_dt IS NULL THEN 'null' WHEN trim(reg_dt) = '' THEN 'empty' ELSE 'format' END AS reason
FROM parsed WHERE ts IS NULL
"""

HOURLY_DIRECTION_VOLUMES = _COUNTS + "SELECT * FROM hourly"

NETWORK_HOURLY_VOLUMES = _COUNTS + """
SELECT crsrd_id, date, day_type, hour, CAST(sum(volume) AS BIGINT) AS volume,
       count(DISTINCT dir) AS directions
FROM hourly GROUP BY ALL
"""

GROUP_MEMBERSHIP_LOAD = _COUNTS + """
SELECT sa, crsrd_id, count(*) OVER (PARTITION BY sa) AS members FROM pairs
"""

GROUP_TYPICAL_PROFILE = _COUNTS + "SELECT * FROM profile"

GROUP_VOLUME_SHARE = _COUNTS + "SELECT * FROM shares"

GROUP_FEATURE_VECTORS = _COUNTS + """
SELECT s.sa, s.day_type, s.hour,
       list_append(list(coalesce(p.mean_trf / nullif(s.slot_total, 0), 0.0) * 100
                        ORDER BY p.crsrd_id, p.dir), s.total_share * 100) AS features
FROM shares s JOIN profile p USING (sa, day_type, hour)
GROUP BY s.sa, s.day_type, s.hour, s.total_share
"""
