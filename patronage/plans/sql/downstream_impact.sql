-- Transitive dependents at the shortest depth: the ancestor pairs read the other way.
-- uses: upstream_lineage
SELECT ancestor_id AS dataset_id, dataset_id AS dependent_id, depth
FROM upstream_lineage
