"""Graph operators over DataFrames.

Edge tables have ``src`` and ``dst``, vertex tables have ``id``, and ids are 64-bit integers.
*Canonical* edges have non-null endpoints and ``src <= dst``. *Simple* edges are canonical,
deduplicated and free of self-loops; ``graph.simple_edges`` builds them from any edge list.

When an operator takes ``keys``, each combination of values in those non-null columns identifies a
separate graph, and all graphs are processed together in the same Spark jobs.
"""
