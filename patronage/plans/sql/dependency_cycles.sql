-- Nodes on cycles grouped by strongly connected component (mutual reachability).
-- uses: upstream_lineage
WITH cyclic AS (SELECT dataset_id FROM upstream_lineage WHERE dataset_id = ancestor_id),
members AS (
  SELECT a.dataset_id, a.ancestor_id AS member
  FROM upstream_lineage a
  JOIN upstream_lineage b ON a.dataset_id = b.ancestor_id AND a.ancestor_id = b.dataset_id
  WHERE a.dataset_id IN (SELECT dataset_id FROM cyclic)
)
SELECT dataset_id, min(member) AS cycle_group, CAST(count(DISTINCT member) AS BIGINT) AS group_size
FROM members
GROUP BY dataset_id
