"""Query plan helpers shared by the operators: snapshots, size-aware joins, ordering and slicing."""
