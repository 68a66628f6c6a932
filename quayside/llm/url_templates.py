"""URL classification by explicit rules, falling back to a per-host tree of path templates.

The tree is built one path segment at a time. Numbers and long hexadecimal ids become placeholders.
A branch is merged into its parent's wildcard if it is rare, or if its bad-label rate does not differ
significantly from its siblings'. A template is blocked when its smoothed bad-label rate, or
*purity*, is too high.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    unhex,
    when,
)

from quayside.llm.corpus import materialize_table
from quayside.operators.joins import skew_safe_join, materialize_and_join

# Keywords for gambling, adult, drug and advertising sites, used to weakly label unlabelled URLs.
SPAM_WORDS = (
    "casino poker bets betting adult porn xxx escort pills viagra spam ads".split()
)

WILDCARD = "*"

# Chi-square with one degree of freedom, at the 1% level.
CHI2_CRITICAL_VALUE = 6.635

_COUNT_COLUMNS = ("n", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def has_spam_word(url: Column) -> Column:
    """Return a weak label: whether the URL contains any of ``SPAM_WORDS`` as a whole word."""
    return url.rlike(f"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    min_support: int = 5,
    smoothing: float = 3.0,
    max_purity: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` as allow or block. ``is_bad`` is the label, or null if unlabelled.

    Returns one row per input row, including duplicates and null ids: ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``template`` and ``purity``. A URL that is null or has no
    ``://`` gets an empty host and path. The longest matching rule applies, with ties going to the
    first listed. If there are no labels, only rules can block. Other columns are ignored.

    A branch with fewer than ``min_support`` URLs is rare. A template's purity is smoothed towards
    its host's, and a host's towards the global rate, each with a pseudo-count of ``smoothing``.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    urls = materialize_table(urls.withColumn("shape", _normalize_path(col("path"))))
    count_exprs = F.count("*"), F.count("is_bad"), count_if("is_bad")
    path_counts = materialize_table(
        urls.groupBy("host", "shape").agg(
            *map(Column.alias, count_exprs, _COUNT_COLUMNS)
        )
    )
    scored_paths = _with_purity(_with_templates(path_counts, min_support), smoothing)
    scored_urls = materialize_and_join(
        urls,
        scored_paths.select("host", "shape", "template", "purity"),
        ["host", "shape"],
    )

    matched_rule = _match_longest_rule(rules)
    template_verdict = when(col("purity") > max_purity, "block").otherwise("allow")
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(host_matches & col("path").startswith(rule.path), struct(*fields))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)


def _normalize_path(path: Column) -> Column:
    return regexp_replace(
        regexp_replace(path, "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
    )


def _aggregate_counts(
    df: DataFrame, keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _with_templates(path_counts: DataFrame, min_support: int) -> DataFrame:
    """Assign a ``template`` to each path by traversing all hosts' trees top-down in parallel.

    Merging branches also merges their subtrees. Each iteration processes only the unfinished
    paths and advances them past their tree's next branch point.
    """
    initial_cols = {
        "template": col("host"),
        "rest": _drop_leading_segments(split("shape", "/"), lit(1)),
    }
    nodes = materialize_table(
        path_counts.withColumns({**initial_cols, "node": monotonically_increasing_id()})
    )
    node_dfs = [nodes]
    while not (unfinished := nodes.filter(size("rest") > 0)).isEmpty():
        nodes = materialize_and_join(
            unfinished, _count_steps_to_branch(unfinished, min_support), ["node"]
        )
        nodes = nodes.withColumn("template", concat_ws("/", "template", "steps"))
        nodes = nodes.withColumn(
            "rest", _drop_leading_segments(col("rest"), size("steps"))
        )
        nodes = materialize_table(nodes.drop("steps"))
        node_dfs.append(nodes)
    finished = reduce(DataFrame.unionByName, node_dfs).filter(size("rest") == 0)
    return finished.drop("rest", "node")


def _count_steps_to_branch(nodes: DataFrame, min_support: int) -> DataFrame:
    """Return each node's next segments (``steps``), through the level where its template branches.

    Until they diverge, the paths are siblings at every level, so those levels are evaluated at once.
    """
    level_keys = ["tree", "level"]
    branch_keys = ["tree", "level", "segment"]

    # Key on a hash of the template, since the template may be too long to repeat for each segment.
    segments = nodes.withColumn("tree", unhex(sha2("template", 256)))
    segments = segments.select(
        "node", "tree", *_COUNT_COLUMNS, posexplode("rest").alias("level", "segment")
    )
    branches = materialize_table(_aggregate_counts(segments, branch_keys))
    branch_stats = materialize_and_join(
        branches, _aggregate_counts(branches, level_keys, "all_"), level_keys
    )
    has_siblings = col("n") < col("all_n")
    should_merge = (col("n") < min_support) | (has_siblings & ~_differs_from_siblings())
    step = when(should_merge, WILDCARD).otherwise(col("segment")).alias("step")
    steps = materialize_table(branch_stats.select(*branch_keys, step))

    divergence_flags = steps.groupBy(*level_keys).agg(
        (F.min("step") != F.max("step")).alias("parts")
    )
    branch_points = (
        divergence_flags.filter("parts")
        .groupBy("tree")
        .agg(F.min("level").alias("fork"))
    )
    resolved_steps = materialize_and_join(steps, branch_points, ["tree"]).filter(
        "fork IS NULL OR level <= fork"
    )
    steps_by_node = materialize_and_join(
        segments, resolved_steps.drop("fork"), branch_keys, "inner"
    ).groupBy("node")
    return steps_by_node.agg(
        sort_array(collect_list(struct("level", "step")))["step"].alias("steps")
    )


def _drop_leading_segments(segments: Column, count: Column) -> Column:
    return F.slice(segments, count + 1, size(segments))


def _differs_from_siblings() -> Column:
    """Run Pearson's chi-square test on a branch's labels against its siblings' pooled labels."""
    bad_rate = try_divide("all_bad", "all_labelled")
    sibling_fraction = 1 - try_divide("labelled", "all_labelled")
    variance = col("labelled") * sibling_fraction * bad_rate * (1 - bad_rate)
    chi_square = try_divide((col("bad") - col("labelled") * bad_rate) ** 2, variance)
    return coalesce(chi_square > CHI2_CRITICAL_VALUE, lit(False))


def _with_purity(nodes: DataFrame, smoothing: float) -> DataFrame:
    def smooth_bad_rate(prefix: str, prior: Column) -> Column:
        n_bad = col(f"{prefix}bad")
        n_labelled = col(f"{prefix}labelled")
        return (n_bad + smoothing * prior) / (n_labelled + smoothing)

    host_counts = materialize_table(_aggregate_counts(nodes, ["host"], "host_"))
    global_rate = host_counts.agg(
        try_divide(F.sum("host_bad"), F.sum("host_labelled"))
    ).first()[0]
    nodes = materialize_and_join(
        nodes, _aggregate_counts(nodes, ["template"], "template_"), ["template"]
    )
    purity = smooth_bad_rate(
        "template_", smooth_bad_rate("host_", lit(global_rate or 0.0))
    )
    return skew_safe_join(nodes, host_counts, ["host"], "left").withColumn(
        "purity", purity
    )
