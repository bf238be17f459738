-- Transitive ancestors at the shortest depth; walks are cut at the node count, so cycles end.
WITH RECURSIVE e AS (SELECT DISTINCT dataset_id, parent_id FROM edges),
n AS (SELECT count(*) AS nodes FROM (SELECT dataset_id FROM e UNION SELECT parent_id FROM e)),
walk(dataset_id, ancestor_id, depth) AS (
  SELECT dataset_id, parent_id, 1 FROM e
  UNION
  SELECT w.dataset_id, e.parent_id, w.depth + 1
  FROM walk w JOIN e ON w.ancestor_id = e.dataset_id
  WHERE w.depth < (SELECT nodes FROM n)
)
SELECT dataset_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth
FROM walk
GROUP BY dataset_id, ancestor_id
