-- Refresh status per catalog dataset at 2024-12-24 13:37:30.
-- uses: stored_dependencies
WITH log AS (SELECT * FROM refresh_log WHERE finished_at <= TIMESTAMP '2024-12-24 13:37:30'),
latest AS (
  SELECT dataset_id, max(finished_at) AS last_refreshed_at,
         max(code_version) FILTER (WHERE finished_at = last_at) AS logged_version
  FROM (SELECT *, max(finished_at) OVER (PARTITION BY dataset_id) AS last_at FROM log)
  GROUP BY dataset_id
),
cat AS (
  SELECT dataset_id, kind, code_version,
         epoch_us(TIMESTAMP '2024-12-24 13:37:30')
           - epoch_us(TIMESTAMP '2024-12-24 13:37:30') % (period_seconds * 1000000) AS start_us
  FROM datasets
),
deps AS (
  SELECT s.dataset_id, count(*) AS stored_deps,
         count(CASE WHEN c.start_us IS NOT NULL AND epoch_us(l.last_refreshed_at) >= c.start_us
                    THEN 1 END) AS fresh_deps
  FROM stored_dependencies s
  JOIN cat c ON c.dataset_id = s.dataset_id
  LEFT JOIN latest l ON l.dataset_id = s.dependency_id
  GROUP BY s.dataset_id
)
SELECT c.dataset_id, c.kind, l.last_refreshed_at,
       CAST(coalesce(d.stored_deps, 0) AS BIGINT) AS stored_deps,
       CAST(coalesce(d.fresh_deps, 0) AS BIGINT) AS fresh_deps,
       CASE WHEN c.kind = 'source' THEN 'unmanaged'
            WHEN c.kind = 'view' AND l.last_refreshed_at IS NULL THEN 'missing'
            WHEN c.kind = 'view' AND l.logged_version IS DISTINCT FROM c.code_version THEN 'code_changed'
            WHEN c.kind = 'view' THEN 'current'
            WHEN c.kind = 'table' AND epoch_us(l.last_refreshed_at) >= c.start_us THEN 'current'
            WHEN c.kind = 'table' AND coalesce(d.fresh_deps, 0) = coalesce(d.stored_deps, 0) THEN 'ready'
            WHEN c.kind = 'table' THEN 'waiting' END AS status
FROM cat c
LEFT JOIN latest l ON l.dataset_id = c.dataset_id
LEFT JOIN deps d ON d.dataset_id = c.dataset_id
