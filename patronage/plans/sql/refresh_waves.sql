-- Longest path to a node without parents; NULL on or below a cycle.
-- uses: upstream_lineage
WITH RECURSIVE e AS (SELECT DISTINCT dataset_id, parent_id FROM edges),
nodes AS (SELECT dataset_id FROM datasets UNION SELECT dataset_id FROM e UNION SELECT parent_id FROM e),
cyclic AS (SELECT dataset_id FROM upstream_lineage WHERE dataset_id = ancestor_id),
blocked AS (
  SELECT dataset_id FROM cyclic
  UNION
  SELECT l.dataset_id FROM upstream_lineage l JOIN cyclic c ON l.ancestor_id = c.dataset_id
),
paths(dataset_id, len) AS (
  SELECT dataset_id, 0 FROM nodes WHERE dataset_id NOT IN (SELECT dataset_id FROM e)
  UNION
  SELECT e.dataset_id, p.len + 1 FROM paths p JOIN e ON e.parent_id = p.dataset_id
  WHERE e.dataset_id NOT IN (SELECT dataset_id FROM blocked)
)
SELECT n.dataset_id,
       CAST(CASE WHEN n.dataset_id IN (SELECT dataset_id FROM blocked) THEN NULL
                 ELSE (SELECT max(len) FROM paths p WHERE p.dataset_id = n.dataset_id) END AS INTEGER)
           AS wave
FROM nodes n
