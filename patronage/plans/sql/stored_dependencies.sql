-- Nearest stored ancestors of each child, walking through views only.
WITH RECURSIVE e AS (SELECT DISTINCT dataset_id, parent_id FROM edges),
views AS (SELECT dataset_id FROM datasets WHERE kind = 'view'),
walk(dataset_id, node) AS (
  SELECT dataset_id, parent_id FROM e
  UNION
  SELECT w.dataset_id, e.parent_id
  FROM walk w JOIN e ON w.node = e.dataset_id
  WHERE w.node IN (SELECT dataset_id FROM views)
)
SELECT DISTINCT dataset_id, node AS dependency_id
FROM walk
WHERE node NOT IN (SELECT dataset_id FROM views)
