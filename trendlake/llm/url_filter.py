"""Judging URLs by explicit rules and by a tree of path templates for each host, from built-in functions alone.

The tree is grown from the root, one path segment per level. Segments that only identify an item become the
wildcard ``*``. Sibling branches with about the same share of bad pages are merged, and their subtrees with them,
so that each template gathers as many labels as it soundly can.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from trendlake.llm.columns import numeric_columns, restore, alias_by_position
from trendlake.operators.joins import join_splitting_hot_keys
from trendlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Hashes and UUIDs, then any other number.
_IDENTIFIER = (
    "(?<![0-9A-Za-z])(?=[A-Fa-f]{0,15}[0-9])[0-9A-Fa-f-]{16,64}+(?![0-9A-Za-z])|[0-9]+"
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_NODE_KEY = ["host", "template"]


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains, if a URL's path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    # Deeper segments are not told apart: together they read `**`.
    depth: int = 6
    # Segments with fewer URLs than `rare_below` are a wildcard where a node has at least `min_variants` of them.
    rare_below: int = 3
    min_variants: int = 5
    # Siblings with enough labels merge if their bad shares lie in the same band and within so many standard
    # errors of the band's.
    min_labels_to_merge: int = 3
    bands: int = 3
    max_standard_errors: float = 3.0
    # Purity is the share of bad labels after adding this many made-up good and bad ones.
    prior_good: float = 1.5
    prior_bad: float = 0.5
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule``, ``verdict``, the URL's ``template`` and its ``purity``.

    ``bad`` labels a page, and is null for those that nobody has judged. A rule's verdict comes first, and ``block``
    among equally long rules. Without one, a URL is blocked if its template's smoothed share of bad labels reaches
    ``settings.min_purity``. A null URL, or one without ``://``, has an empty host and path and is judged like any
    other. Repeated rows each count, and each get the same verdict.
    """
    host, path = split_url(url)
    rows = alias_by_position(
        pages, host=host, path=path, shape=_masked_path_segments(path, settings.depth)
    )
    templates = learn_templates(pages, bad, settings, url).select(
        "host", "shape", "n_urls", "template", "purity"
    )
    rows = join_splitting_hot_keys(
        rows, templates, ["host", "shape"], "n_urls", ["path", *numeric_columns(rows)]
    )

    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rule = coalesce(
        *map(_match_rule, ranked),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
    learned = when(col("purity") >= settings.min_purity, BLOCK).otherwise(ALLOW)
    verdict = coalesce("rule.verdict", learned).alias("verdict")
    results = (
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "template",
        "purity",
    )
    return restore(rows.withColumn("rule", rule), pages, *results)


def attach_labels(pages: DataFrame, key: Column, labels: DataFrame) -> DataFrame:
    """Add ``bad`` from the ``labels`` (``key``, ``bad``) that a page's ``key`` finds; bad wins a conflict.

    Any number of pages may share a key or have none.
    """
    rows = alias_by_position(pages, key=concat_ws("", key))
    known = labels.groupBy(col("key").cast("string").alias("key")).agg(
        F.max("bad").alias("bad")
    )
    lookup = materialize(rows.groupBy("key").count().join(known, "key", "left"))
    labelled = join_splitting_hot_keys(
        rows, lookup, ["key"], "count", ["key", *numeric_columns(rows)]
    )
    return materialize(restore(labelled, pages, "bad"))


def split_url(url: str | Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, with A-Z lower-cased, and the path without query or fragment."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path


def learn_templates(
    pages: DataFrame,
    bad: Column,
    settings: TreeSettings = TreeSettings(),
    url: str = "url",
) -> DataFrame:
    """Each ``host`` and ``shape``, a path with identifiers masked, with its tallies, ``template`` and ``purity``."""
    host, path = split_url(url)
    shapes = materialize(
        pages.groupBy(
            host.alias("host"),
            _masked_path_segments(path, settings.depth).alias("shape"),
        )
        .agg(
            *(
                tally.alias(name)
                for tally, name in zip(
                    (count("*"), count(bad), count_if(bad)), _COUNT_COLUMNS
                )
            )
        )
        .withColumn("template", lit(""))
    )
    for level in range(shapes.agg(F.max(array_size("shape"))).first()[0] or 0):
        shapes = _extend_templates(shapes, level, settings)

    smoothed = (F.sum("n_bad") + settings.prior_bad) / (
        F.sum("n_labelled") + settings.prior_bad + settings.prior_good
    )
    return materialize(
        _with_group_totals(shapes, _NODE_KEY, "shape", smoothed.alias("purity"))
    )


def _masked_path_segments(path: Column, depth: int) -> Column:
    segments = regexp_extract_all(
        regexp_replace(path, _IDENTIFIER, "*"), lit("[^/]+"), 0
    )
    return transform(
        F.slice(segments, 1, depth + 1),
        lambda name, level: when(level < depth, name).otherwise("**"),
    )


def _match_rule(rule: Rule) -> Column:
    if rule.verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict!r}")
    fits = concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )
    return when(
        fits,
        struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        ),
    )


def _with_group_totals(
    rows: DataFrame, keys: list[str], spread_by: str, *totals: Column
) -> DataFrame:
    """Like a window over ``keys``, but without bringing the rows of a key into one task."""
    lookup = materialize(rows.groupBy(*keys).agg(count("*").alias("n_rows"), *totals))
    return join_splitting_hot_keys(rows, lookup, keys, "n_rows", [spread_by]).drop(
        "n_rows"
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Extend the ``template`` of every shape that reaches this level by the branch that its segment falls in."""
    shapes = shapes.withColumn("segment", coalesce(get("shape", level), lit("")))
    branches = materialize(
        shapes.groupBy(*_NODE_KEY, "segment").agg(
            count("*").alias("n_shapes"),
            *(F.sum(tally).alias(tally) for tally in _COUNT_COLUMNS),
        )
    )
    segment = col("segment")
    labelled = col("n_labelled")
    bad = col("n_bad")
    rare = (segment != "") & (col("n_urls") < settings.rare_below)
    mergeable = (segment != "") & ~rare & (labelled >= settings.min_labels_to_merge)
    band = when(
        mergeable, floor(settings.bands * (bad + 0.5) / (labelled + 1)).cast("int")
    )

    def pool(number: int) -> Column:
        parts = {
            "labelled": (F.sum, labelled),
            "bad": (F.sum, bad),
            "low": (F.min, segment),
            "high": (F.max, segment),
        }
        return struct(
            *(
                total(when(band == number, value)).alias(name)
                for name, (total, value) in parts.items()
            )
        )

    pools = array(*map(pool, range(settings.bands)))
    branches = _with_group_totals(
        branches,
        _NODE_KEY,
        "segment",
        count_if(rare).alias("variants"),
        pools.alias("pools"),
    )

    peers = get("pools", band)
    share = (peers["bad"] + 0.5) / (peers["labelled"] + 1)
    similar = (
        bad - labelled * share
    ) ** 2 <= settings.max_standard_errors**2 * labelled * share * (1 - share)
    step = (
        when(segment == "", "")
        .when(rare & (col("variants") >= settings.min_variants), "/*")
        .when(
            similar & (peers["low"] < peers["high"]),
            format_string("/{%s..%s}", peers["low"], peers["high"]),
        )
        .otherwise(concat(lit("/"), segment))
    )
    steps = materialize(
        branches.select(*_NODE_KEY, "segment", "n_shapes", step.alias("step"))
    )
    stepped = join_splitting_hot_keys(
        shapes, steps, [*_NODE_KEY, "segment"], "n_shapes", ["shape"]
    )
    return materialize(
        stepped.select(
            "host",
            "shape",
            *_COUNT_COLUMNS,
            concat("template", "step").alias("template"),
        )
    )
