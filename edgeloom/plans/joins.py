"""Joins between edge tables (``src``, ``dst``) and vertex tables (``id``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from edgeloom.plans.ordering import with_row_number
from edgeloom.plans.sieves import bloom_split_for_join
from edgeloom.plans.snapshots import Snapshot

_MAX_INLINE_GROUP_KEYS = 64
_WORD_BITS = 64


def join_on_end(
    edges: DataFrame,
    vertices: DataFrame,
    end: str,
    how: str = "inner",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``edges`` to ``vertices`` on ``keys`` and on endpoint column ``end`` equal to ``id``."""
    # Put the id first in the join key because sorts compare their first column fastest.
    return edges.join(vertices.withColumnRenamed("id", end), [end, *keys], how)


def edges_avoiding(
    edges: DataFrame, vertices: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with neither endpoint in ``vertices``."""
    for end in ("src", "dst"):
        edges = join_on_end(edges, vertices, end, "left_anti", keys)
    return edges


def edges_within(
    edges: DataFrame, vertices: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with both endpoints in ``vertices``."""
    for end in ("src", "dst"):
        edges = join_on_end(edges, vertices, end, "left_semi", keys)
    return edges


def flag_edges(edges: DataFrame, selected: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` flagging the edges in ``selected``, which must be distinct."""
    flags = selected.selectExpr("src", "dst", f"true AS {name}")
    return edges.join(flags, ["src", "dst"], "left").fillna(False, [name])


def flag_edges_with_prefilter(
    edges: DataFrame, selected: Snapshot, name: str
) -> DataFrame:
    """Apply ``flag_edges`` to materialized edges, shuffling only possible matches."""
    pairs = Snapshot(selected.frame.select("src", "dst"), selected.rows)
    candidates, unmatched = bloom_split_for_join(edges, pairs)
    flagged = flag_edges(candidates, pairs.for_join(), name)
    return flagged.unionByName(unmatched.withColumn(name, F.lit(False)))


class GroupKeys:
    """The distinct values of a grouping column such as ``set_id``, used for per-group results.

    A short list is inlined as a literal. A longer one stays in a table and is joined by row number.
    """

    def __init__(self, df: DataFrame, column: str):
        self.column = column
        values = df.select(column).distinct()
        first_rows = values.take(_MAX_INLINE_GROUP_KEYS + 1)
        if len(first_rows) <= _MAX_INLINE_GROUP_KEYS:
            self._table, self._count = None, len(first_rows)
            array_type = ArrayType(values.schema[column].dataType)
            self._inline = F.lit([row[column] for row in first_rows]).cast(array_type)
        else:
            self._table = with_row_number(values, [column], "_copy")
            self._count = self._table.rows

    def give_each(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per group, within its existing partition."""
        if self._table is None:
            return df.withColumn(self.column, F.explode(self._inline))
        exploded = df.selectExpr(
            "*", f"explode(sequence(1L, {self._table.rows}L)) AS _copy"
        )
        return exploded.join(self._table.for_join(), "_copy").drop("_copy")

    def to_bits(self, df: DataFrame) -> DataFrame:
        """Replace the group key with a ``_word`` index and one bit of the 64-bit mask ``_bits``."""
        if self._table is None:
            key_matches = F.transform(
                self._inline, lambda key: key.eqNullSafe(F.col(self.column))
            )
            df = df.withColumn("_copy", F.array_position(key_matches, True))
        else:
            key_indices = self._table.for_join().withColumnRenamed(
                self.column, "_owner"
            )
            df = df.join(key_indices, F.col(self.column).eqNullSafe(F.col("_owner")))
        return df.selectExpr(
            "*",
            f"(_copy - 1) div {_WORD_BITS} AS _word",
            f"shiftleft(1L, int((_copy - 1) % {_WORD_BITS})) AS _bits",
        ).drop(self.column, "_owner", "_copy")

    def masks(self, vertices: DataFrame) -> DataFrame:
        """Aggregate group membership into one ``_bits`` mask per ``id`` and ``_word``."""
        bits = self.to_bits(vertices.select(self.column, "id"))
        return bits.groupBy("id", "_word").agg(F.expr("bit_or(_bits) AS _bits"))

    def from_bits(self, df: DataFrame) -> DataFrame:
        """Explode ``_word`` and ``_bits`` into one row per group, with its ``_bit`` position."""
        bit_positions = F.lit(list(range(min(self._count, _WORD_BITS)))).cast(
            "array<int>"
        )
        exploded = (
            df.withColumn("_bit", F.explode(bit_positions))
            .filter("getbit(_bits, _bit) = 1")
            .selectExpr("*", f"_word * {_WORD_BITS} + _bit + 1 AS _copy")
        )
        if self._table is None:
            return exploded.withColumn(self.column, F.get(self._inline, "_bit")).drop(
                "_copy"
            )
        return exploded.join(self._table.for_join(), "_copy").drop("_copy")

    def edges_avoiding(self, edges: DataFrame, masks: DataFrame) -> DataFrame:
        """Return each edge once per group that is absent from the ``masks`` of both endpoints.

        Each edge is joined once per 64 groups and replicated afterwards. Replicating before the
        joins would shuffle every copy and send all copies of a hub's edges to one skewed task.
        """
        df = self._with_all_bits(edges)
        exclusion_masks = masks.withColumnRenamed("_bits", "_taken")
        for end in ("src", "dst"):
            df = (
                join_on_end(df, exclusion_masks, end, "left", ["_word"])
                .withColumn("_bits", F.expr("_bits & ~coalesce(_taken, 0L)"))
                .filter("_bits != 0")
                .drop("_taken")
            )
        return self.from_bits(df).drop("_word", "_bits", "_bit")

    def _with_all_bits(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_word``, with every group's bit set in ``_bits``."""
        last_word, last_bit = divmod(self._count - 1, _WORD_BITS)
        word_expr = (
            "0L" if self._table is None else f"explode(sequence(0L, {last_word}L))"
        )
        n_unused = f"if(_word = {last_word}, {_WORD_BITS - 1 - last_bit}, 0)"
        return df.selectExpr("*", f"{word_expr} AS _word").selectExpr(
            "*", f"shiftrightunsigned(-1L, {n_unused}) AS _bits"
        )
