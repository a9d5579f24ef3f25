"""Built-in queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

Queries that write files take an optional ``output_dir``, which defaults to a new directory under
the shared checkpoint directory. Where the input fully determines the result, a ``*_SQL`` constant
next to the query holds the equivalent DuckDB SQL, and the tests compare the two.
"""
