"""Parse and format edge lines: two comma-separated 64-bit integers, with extra fields ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_LINE = r"\A[+-]?[0-9]+,[+-]?[0-9]+(?:,|\z)"
_PADDED_LINE = r"\A[ \t]*[+-]?[0-9]+[ \t]*,[ \t]*[+-]?[0-9]+[ \t]*(?:,|\z)"


def parse_lines(lines: DataFrame, allow_padding: bool = False) -> DataFrame:
    """Parse ``line_text``, adding the endpoints ``src <= dst`` and a ``problem`` column.

    Valid lines have a null ``problem``. Malformed lines have null endpoints and a ``problem`` of
    ``short`` (no comma), ``not_integer`` or ``overflow``. ``allow_padding`` accepts spaces and
    tabs around the two numbers.
    """
    pattern = _PADDED_LINE if allow_padding else _STRICT_LINE
    first = "try_cast(substring_index(line_text, ',', 1) AS bigint)"
    second = "try_cast(substring_index(substring_index(line_text, ',', 2), ',', -1) AS bigint)"
    fields = f"struct(_fits, if(_fits, {first}, NULL), if(_fits, {second}, NULL))"
    is_valid = "_first IS NOT NULL AND _second IS NOT NULL"
    return (
        lines.withColumn("_fits", F.col("line_text").rlike(pattern))
        # The generator blocks predicate pushdown, which would re-parse the line for each filter.
        .selectExpr(
            "*", f"inline(array({fields})) AS (_digits, _first, _second)"
        ).selectExpr(
            "* EXCEPT (_fits, _digits, _first, _second)",
            f"if({is_valid}, least(_first, _second), NULL) AS src",
            f"if({is_valid}, greatest(_first, _second), NULL) AS dst",
            f"""CASE WHEN {is_valid} THEN NULL
                     WHEN _digits THEN 'overflow'
                     WHEN contains(line_text, ',') THEN 'not_integer'
                     ELSE 'short' END AS problem""",
        )
    )


def format_edge_line() -> Column:
    """Format an edge as a ``src,dst`` line."""
    return F.expr("concat(src, ',', dst) AS line_text")
