-- Refresh counts, largest gap and late gaps between consecutive distinct refreshes per table.
WITH tables AS (SELECT dataset_id, period_seconds FROM datasets WHERE kind = 'table'),
log AS (SELECT r.* FROM refresh_log r WHERE r.dataset_id IN (SELECT dataset_id FROM tables)),
totals AS (
  SELECT dataset_id, count(*) AS refresh_count, min(finished_at) AS first_refreshed_at,
         max(finished_at) AS last_refreshed_at
  FROM log GROUP BY dataset_id
),
times AS (SELECT DISTINCT dataset_id, epoch_us(finished_at) AS us FROM log),
gaps AS (
  SELECT dataset_id, us - lag(us) OVER (PARTITION BY dataset_id ORDER BY us) AS gap FROM times
),
gap_stats AS (
  SELECT g.dataset_id, max(g.gap) AS max_gap_us,
         count(CASE WHEN t.period_seconds IS NOT NULL AND g.gap > t.period_seconds * 1000000 THEN 1 END)
           AS late
  FROM gaps g JOIN tables t ON t.dataset_id = g.dataset_id
  WHERE g.gap IS NOT NULL
  GROUP BY g.dataset_id
)
SELECT t.dataset_id, t.period_seconds,
       CAST(coalesce(o.refresh_count, 0) AS BIGINT) AS refresh_count,
       o.first_refreshed_at, o.last_refreshed_at,
       CAST(floor(s.max_gap_us / 1000000) AS BIGINT) AS max_gap_seconds,
       CAST(coalesce(s.late, 0) AS BIGINT) AS late_gaps
FROM tables t
LEFT JOIN totals o ON o.dataset_id = t.dataset_id
LEFT JOIN gap_stats s ON s.dataset_id = t.dataset_id
