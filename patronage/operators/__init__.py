"""Table transforms: staging, scoring, marts, web roll-ups, audits and lineage."""
