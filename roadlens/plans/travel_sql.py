"""Reference SQL (DuckDB dialect) for the travel-time reports.

Written independently of the Spark code over the raw views ``rse_passages`` and
``rse_sections``, with the reports' default parameters.
"""

_PASSAGES = r"""
WITH one_copy AS (
  SELECT DISTINCT ON (src_file, src_row) * FROM rse_passages
),
p AS (
  SELECT src_file, src_row,
         CASE WHEN regexp_full_match(reg_ymdhms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(reg_ymdhms AS TIMESTAMP) END AS reg_ts,
         obe_id, before_rse_id, rse_id,
         before_colct_ymdhms AS before_colct, now_colct_ymdhms AS now_colct,
         CAST(try_strptime(CAST(now_colct_ymdhms // 1000000 AS VARCHAR), '%Y%m%d') AS DATE) AS now_date,
         before_now_trvl_tm AS trvl_tm, before_now_process_error_cd AS error_cd,
         try_strptime(CAST(now_colct_ymdhms AS VARCHAR), '%Y%m%d%H%M%S') AS detected,
         try_strptime(CAST(before_colct_ymdhms AS VARCHAR), '%Y%m%d%H%M%S') AS before_detected
  FROM one_copy
),
ptab AS (
  SELECT *, CASE WHEN now_date IS NOT NULL THEN CAST(now_colct % 1000000 AS INTEGER) END AS now_hms
  FROM p
),
spots AS (
  SELECT before_rse_id AS reader FROM rse_sections UNION SELECT rse_id FROM rse_sections
),
days AS (
  SELECT CAST(d AS DATE) AS now_date
  FROM (SELECT min(now_date) AS lo, max(now_date) AS hi FROM ptab) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
),
area AS (
  SELECT * FROM ptab
  WHERE now_date IS NOT NULL AND error_cd = 1305
    AND (before_rse_id IN (SELECT reader FROM spots) OR rse_id IN (SELECT reader FROM spots))
),
filtered AS (SELECT * FROM area WHERE now_hms BETWEEN 93000 AND 103000),
labelled AS (
  SELECT f.*, s.sect_seq, s.sect_nm
  FROM filtered f JOIN rse_sections s ON f.before_rse_id || '-' || f.rse_id = s.sect_nm
),
firsts AS (
  SELECT * FROM labelled
  QUALIFY row_number() OVER (PARTITION BY now_date, obe_id, sect_nm ORDER BY src_file, src_row) = 1
),
timed AS (SELECT * FROM firsts WHERE trvl_tm IS NOT NULL),
quart AS (
  SELECT now_date, sect_nm, count(*) AS n, avg(trvl_tm) AS mean,
         quantile_cont(trvl_tm, 0.25) AS q1, quantile_cont(trvl_tm, 0.5) AS median,
         quantile_cont(trvl_tm, 0.75) AS q3
  FROM timed GROUP BY ALL
),
boxes AS (
  SELECT q.now_date AS date, q.sect_nm, q.n, q.mean, q.q1, q.median, q.q3,
         least(min(CASE WHEN t.trvl_tm >= q.q1 - 1.5 * (q.q3 - q.q1) THEN t.trvl_tm END), q.q1) AS whisker_lo,
         greatest(max(CASE WHEN t.trvl_tm <= q.q3 + 1.5 * (q.q3 - q.q1) THEN t.trvl_tm END), q.q3) AS whisker_hi,
         round_even(q.median * 10, 0) / 10 AS median_label
  FROM quart q JOIN timed t ON t.now_date = q.now_date AND t.sect_nm = q.sect_nm
  GROUP BY q.now_date, q.sect_nm, q.n, q.mean, q.q1, q.median, q.q3
)
"""

PASSAGE_INGEST = _PASSAGES + """
SELECT src_file, src_row, reg_ts, obe_id, before_rse_id, rse_id, before_colct, now_colct,
       now_date, now_hms, trvl_tm, error_cd FROM ptab
"""

FILTERED_PASSAGES = _PASSAGES + """
SELECT src_file, src_row, now_date, now_hms, obe_id, before_rse_id, rse_id, trvl_tm FROM filtered
"""

SECTION_PASSAGES = _PASSAGES + """
SELECT src_file, src_row, now_date, obe_id, sect_seq, sect_nm, trvl_tm FROM labelled
"""

FIRST_PASSAGES = _PASSAGES + """
SELECT now_date, obe_id, sect_nm, trvl_tm, src_file, src_row FROM firsts
"""

DAILY_PASSAGE_COUNTS = _PASSAGES + """
SELECT d.now_date AS date, count(f.obe_id) AS passages,
       CAST(count(DISTINCT f.obe_id) + coalesce(max(CASE WHEN f.src_file IS NOT NULL AND f.obe_id IS NULL
                                                    THEN 1 ELSE 0 END), 0) AS BIGINT) AS vehicles
FROM days d LEFT JOIN filtered f ON f.now_date = d.now_date
GROUP BY d.now_date
"""

SECTION_TRAVEL_STATS = _PASSAGES + """
SELECT d.now_date AS date, s.sect_seq, s.sect_nm,
       CAST(count(DISTINCT f.obe_id) + coalesce(max(CASE WHEN f.src_file IS NOT NULL AND f.obe_id IS NULL
                                                    THEN 1 ELSE 0 END), 0) AS BIGINT) AS vehicles,
       count(f.obe_id) AS passages, count(f.trvl_tm) AS n_times,
       coalesce(sum(f.trvl_tm), 0.0) AS sum_tt, avg(f.trvl_tm) AS mean_tt,
       quantile_cont(f.trvl_tm, 0.5) AS median_tt
FROM days d CROSS JOIN rse_sections s
LEFT JOIN firsts f ON f.now_date = d.now_date AND f.sect_nm = s.sect_nm
GROUP BY d.now_date, s.sect_seq, s.sect_nm
"""

SECTION_BOX_STATS = _PASSAGES + "SELECT * FROM boxes"

SECTION_OUTLIERS = _PASSAGES + """
SELECT t.now_date AS date, t.sect_nm, t.obe_id, t.trvl_tm, t.src_file, t.src_row
FROM timed t JOIN boxes b ON b.date = t.now_date AND b.sect_nm = t.sect_nm
WHERE t.trvl_tm < b.whisker_lo OR t.trvl_tm > b.whisker_hi
"""

SECTION_HOURLY_TRAVEL_STATS = _PASSAGES + """
, hourly AS (
  SELECT a.*, CAST(a.now_hms // 10000 AS INTEGER) AS hour, s.sect_nm
  FROM area a JOIN rse_sections s ON a.before_rse_id || '-' || a.rse_id = s.sect_nm
  QUALIFY row_number() OVER (PARTITION BY a.now_date, CAST(a.now_hms // 10000 AS INTEGER), a.obe_id, s.sect_nm
                             ORDER BY a.src_file, a.src_row) = 1
)
SELECT now_date AS date, hour, sect_nm,
       CAST(count(DISTINCT obe_id) + max(CASE WHEN obe_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS vehicles,
       count(obe_id) AS passages, avg(trvl_tm) AS mean_tt, quantile_cont(trvl_tm, 0.5) AS median_tt
FROM hourly GROUP BY ALL
"""

READER_DAILY_VOLUMES = _PASSAGES + """
SELECT now_date AS date, rse_id, count(*) AS passages, count(DISTINCT obe_id) AS vehicles,
       avg(trvl_tm) AS mean_tt
FROM ptab WHERE now_date IS NOT NULL GROUP BY ALL
"""

PASSAGE_ERROR_CODES = _PASSAGES + """
SELECT now_date AS date, error_cd, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY now_date) AS share
FROM ptab GROUP BY now_date, error_cd
"""

LATE_PASSAGES = _PASSAGES + """
SELECT src_file, src_row, rse_id, detected, date_diff('second', detected, reg_ts) AS delay_s
FROM ptab
WHERE detected IS NOT NULL AND reg_ts IS NOT NULL AND date_diff('second', detected, reg_ts) > 3600
"""

PASSAGE_STAMP_CHECK = _PASSAGES + """
SELECT src_file, src_row, obe_id, trvl_tm, date_diff('second', before_detected, detected) AS gap_s
FROM ptab
WHERE before_detected IS NOT NULL AND detected IS NOT NULL AND trvl_tm IS NOT NULL
  AND abs(trvl_tm - date_diff('second', before_detected, detected)) > 1
"""

SECTION_SPEEDS = _PASSAGES + """
, day_first AS (
  SELECT a.*, s.sect_nm, s.length_m
  FROM area a JOIN rse_sections s ON a.before_rse_id || '-' || a.rse_id = s.sect_nm
  QUALIFY row_number() OVER (PARTITION BY a.now_date, a.obe_id, s.sect_nm
                             ORDER BY a.src_file, a.src_row) = 1
)
SELECT now_date AS date, sect_nm, length_m, count(*) AS n,
       quantile_cont(length_m / trvl_tm * 3.6, 0.5) AS median_kmh,
       avg(length_m / trvl_tm * 3.6) AS mean_kmh, quantile_cont(trvl_tm, 0.5) AS median_tt
FROM day_first WHERE trvl_tm > 0 GROUP BY ALL
"""

SECTION_TRAVEL_TIME_INDEX = _PASSAGES + """
, day_first AS (
  SELECT a.*, s.sect_nm
  FROM area a JOIN rse_sections s ON a.before_rse_id || '-' || a.rse_id = s.sect_nm
  QUALIFY row_number() OVER (PARTITION BY a.now_date, a.obe_id, s.sect_nm
                             ORDER BY a.src_file, a.src_row) = 1
),
timed_all AS (SELECT * FROM day_first WHERE trvl_tm > 0),
free AS (SELECT sect_nm, quantile_cont(trvl_tm, 0.05) AS free_flow_tt FROM timed_all GROUP BY ALL)
SELECT t.now_date AS date, t.sect_nm, count(*) AS n, quantile_cont(t.trvl_tm, 0.5) AS median_tt,
       f.free_flow_tt, quantile_cont(t.trvl_tm, 0.5) / nullif(f.free_flow_tt, 0) AS index
FROM timed_all t JOIN free f USING (sect_nm)
GROUP BY t.now_date, t.sect_nm, f.free_flow_tt
"""

READER_PAIR_VOLUMES = _PASSAGES + """
SELECT now_date AS date, CAST(now_hms // 10000 AS INTEGER) AS hour, before_rse_id, rse_id,
       count(*) AS passages, count(DISTINCT obe_id) AS vehicles, avg(trvl_tm) AS mean_tt
FROM ptab WHERE now_date IS NOT NULL AND before_rse_id IS NOT NULL
GROUP BY ALL
"""

ROAD_DAILY_VOLUMES = _PASSAGES + """
SELECT p.now_date AS date, r.road_nm, count(*) AS passages, count(DISTINCT p.obe_id) AS vehicles,
       count(DISTINCT p.rse_id) AS readers
FROM ptab p LEFT JOIN rse_readers r ON r.rse_id = p.rse_id
WHERE p.now_date IS NOT NULL
GROUP BY p.now_date, r.road_nm
"""
