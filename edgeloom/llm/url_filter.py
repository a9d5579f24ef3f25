"""Allow or block pages using host and path rules, without joining pages to rules.

Each URL yields one candidate key per combination of host suffix and path prefix, limited to the
lengths that occur in the rules. A Bloom filter cascade over all pages' candidate keys gives an
exact membership test for rule keys. Evaluating a page is therefore a projection of built-in
functions and is unaffected by host skew.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.bloom_cascade import BloomCascade
from edgeloom.plans.snapshots import snapshot

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")
_IS_VALID_RULE = (
    f"verdict IN {_VERDICTS} AND host RLIKE '^[^/]+$' AND path RLIKE '^(/|$)'"
)


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict`` for each page.

    The host is the part of ``url`` from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lowercased. The path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.

    ``rules_df`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path
    is a prefix of the page's path; a null path matches any path. The longest matching rule takes
    precedence, with ties broken by longer host, then ``block``. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Malformed rules raise ``ValueError``.

    Each input row produces one output row, including duplicates and null ids, so empty input gives
    empty output. Extra columns are ignored. ``pages_df`` is read more than once and must not change
    between reads.
    """
    if default not in _VERDICTS:
        raise ValueError(f"The default verdict must be one of {_VERDICTS}")
    rules_snapshot = snapshot(
        rules_df.select("verdict", _ascii_lower("host").alias("host"), "path").fillna(
            "", ["path"]
        ),
        label_counts="collect_set(size(split(host, '[.]')))",
        path_lengths="collect_set(length(path))",
        n_sound=f"count_if({_IS_VALID_RULE})",
    )
    if rules_snapshot.measures["n_sound"] < rules_snapshot.rows:
        raise ValueError(
            f"A rule needs a verdict of {_VERDICTS}, a host, and a path from the root"
        )

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    parsed_df = pages_df.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    candidates = _build_candidate_keys(
        rules_snapshot.measures["label_counts"], rules_snapshot.measures["path_lengths"]
    )
    rule_keys_df = rules_snapshot.frame.select(
        F.concat("host", "path").alias("key"), "verdict"
    )
    candidate_keys_df = parsed_df.select(F.explode(candidates["key"]).alias("key"))
    rule_filter = BloomCascade(rule_keys_df.select("key"), candidate_keys_df)
    block_rules_df = rule_keys_df.filter("verdict = 'block'")
    block_filter = BloomCascade(
        block_rules_df.select("key"), rule_keys_df.select("key")
    )

    matches = F.filter(
        candidates, lambda candidate: rule_filter.contains(candidate["key"])
    )
    verdict = (
        F.when(F.col("rule").isNull(), default)
        .when(block_filter.contains(F.col("rule")), "block")
        .otherwise("allow")
    )
    return parsed_df.withColumn("rule", F.array_max(matches)["key"]).withColumn(
        "verdict", verdict
    )


def _build_candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a row's candidate rule keys as (key length, host length, key) structs for ranking."""

    def build_candidate(suffix: Column, length: Column) -> Column:
        key = F.concat(suffix, F.left("path", length))
        return F.struct(F.length(key), F.length(suffix), key.alias("key"))

    counts, lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in (label_counts, path_lengths)
    )
    suffixes = F.transform(
        counts,
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda suffix: F.transform(
                lengths, lambda length: build_candidate(suffix, length)
            ),
        )
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
