"""URL filtering with allow/block rules and trust/distrust propagation over the host link graph."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from lanetrace.llm.documents import ascii_lower
from lanetrace.operators.joins import Dimension, join_lookup
from lanetrace.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_max_broadcast_bytes,
)

ALLOW, BLOCK = "allow", "block"

# A host is flagged as spam if a dot- or hyphen-delimited part of its name is one of these words.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=[\s"']*+(?:https?:)?//([^/?#"'\s<>]+)"""
)

_MAX_FRONTIERS = 8
_FRONTIER_ROW_BYTES = 32


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains, matched by ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation parameters and the distrust threshold for blocking a host.

    Each seed starts with a score of 1, and each iteration scales the propagated scores by
    ``damping``. Iteration stops once the total frontier score is at most ``tolerance``, so
    per-host precision does not depend on the number of seeds.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.05

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("damping must be from 0 to below 1, and tolerance above 0")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block rules win ties."""
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` host edges, with the number of linking pages as ``weight``."""
    linked_hosts = regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1)
    targets = array_distinct(transform(linked_hosts, lambda host: ascii_lower(host)))
    links = pages.select(
        url_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    return (
        links.where("source != '' AND source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def personalised_pagerank(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute the personalised PageRank ``score`` of every ``host`` reachable from ``seeds``.

    When normalised, the scores are the PageRank of a random walk that restarts at a seed, including
    from dangling hosts. They are left unnormalised so that thresholds do not depend on the number
    of seeds. Each iteration propagates only the previous frontier and is checkpointed. Frontiers
    are summed periodically to keep the query plan and stored data from growing with each iteration.
    """
    totals = links.groupBy("source").agg(
        expr("sum(weight) total"), expr("count(*) n_rows")
    )
    totals = Dimension.of(totals)
    transitions = totals.attach_to(links, "source", sizes=totals.rows).select(
        col("source").alias("host"),
        "target",
        (col("weight") / col("total") * settings.damping).alias("share"),
    )
    transitions = checkpoint(transitions)
    degrees = totals.rows.withColumnRenamed("source", "host")
    frontier, residual = _materialise_frontier(seeds.selectExpr("host", "1D AS score"))
    frontiers = [frontier.rows]
    while residual > settings.tolerance:
        contributions = frontier.attach_to(transitions, "host", "inner", sizes=degrees)
        contributions = contributions.selectExpr(
            "target AS host", "score * share AS score"
        )
        frontier, residual = _materialise_frontier(_sum_scores_by_host([contributions]))
        frontiers.append(frontier.rows)
        if len(frontiers) > _MAX_FRONTIERS:
            frontiers = [checkpoint(_sum_scores_by_host(frontiers))]
    return _sum_scores_by_host(frontiers)


def _materialise_frontier(scores: DataFrame) -> tuple[Dimension, float]:
    """Checkpoint and measure the scores in one pass, returning a ``Dimension`` and their sum."""
    checkpointed, metrics = checkpoint_with_metrics(
        scores,
        moving="coalesce(sum(score), 0)",
        n_bytes=f"coalesce(sum({_FRONTIER_ROW_BYTES} + coalesce(octet_length(host), 0)), 0)",
    )
    can_broadcast = metrics["n_bytes"] <= get_max_broadcast_bytes(scores.sparkSession)
    return Dimension(checkpointed, can_broadcast), metrics["moving"]


def _sum_scores_by_host(frontiers: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("host")
        .agg(F.sum("score").alias("score"))
    )


def classify_hosts(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``host_verdict`` for hosts reachable from any seed.

    ``seeds`` has one ``verdict`` per ``host``. Trust propagates forward from allowed seeds and
    distrust backward from blocked seeds, so a host is penalised for its outbound links but not its
    inbound links. Seeds keep their verdict. Other hosts are blocked if their distrust reaches the
    threshold and exceeds their trust. ``links`` is read twice, so it should be materialised.
    """
    reversed_links = links.selectExpr("target AS source", "source AS target", "weight")
    signals = seeds.select("host", "verdict")
    for name, edges, verdict in ("trust", links, ALLOW), (
        "distrust",
        reversed_links,
        BLOCK,
    ):
        scores = personalised_pagerank(
            edges, seeds.where(col("verdict") == verdict), settings
        )
        signals = signals.unionByName(
            scores.toDF("host", name), allowMissingColumns=True
        )
    trust, distrust = (
        coalesce(F.sum(name), lit(0.0)) for name in ("trust", "distrust")
    )
    should_block = (distrust >= settings.min_distrust) & (distrust > trust)
    verdict = coalesce(F.max("verdict"), when(should_block, BLOCK).otherwise(ALLOW))
    return signals.groupBy("host").agg(
        trust.alias("trust"), distrust.alias("distrust"), verdict.alias("host_verdict")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    settings: PropagationSettings = PropagationSettings(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add a ``verdict`` to each page based on its ``url`` and the links in all pages' ``html``.

    Also adds ``host``, ``path``, the matched ``rule``, and the host's ``trust`` and ``distrust``.
    Pages with no matching rule fall back to the host verdict from ``classify_hosts``. Blocked seeds
    are hosts with a blocked word in their name or with most pages blocked by rules. Other hosts are
    trusted seeds if rules allow more of their pages than they block. Crawls usually skip blocked
    hosts, so a host seen only as a link target is evaluated by its root path. ``seeds`` can override
    the seed ``verdict`` of any ``host``; block takes precedence if overrides conflict.

    A null URL, or one without ``://``, has an empty host and path. It is allowed, like any page
    with no matching rule that is unreachable from the seeds. Null HTML has no links. Duplicate rows
    are kept and counted separately.
    """
    host = url_host(col("url"))
    path = url_path(col("url"))
    parsed = pages.select(
        struct("*").alias("page"), "url", host.alias("host"), path.alias("path")
    )
    parsed = parsed.withColumn(
        "rule", longest_matching_rule(col("host"), col("path"), rules)
    )

    n_allowed, n_blocked = (
        count_if(col("rule.verdict") == value) for value in (ALLOW, BLOCK)
    )
    blocklist = lit(list(blocked_words)).cast("array<string>")
    is_spam = arrays_overlap(split("host", "[.:-]"), blocklist)
    mostly_blocked = 2 * n_blocked > count("*")
    seed_verdict = when(is_spam | mostly_blocked, BLOCK).when(
        n_allowed > n_blocked, ALLOW
    )
    crawled = (
        parsed.where("host != ''").groupBy("host").agg(seed_verdict.alias("verdict"))
    )
    links = checkpoint(host_links(pages))
    root_verdict = longest_matching_rule(col("host"), lit("/"), rules)["verdict"]
    linked = links.selectExpr("target AS host").distinct()
    seed_dfs = [
        linked.withColumn("verdict", when(is_spam, BLOCK).otherwise(root_verdict)),
        crawled,
    ]
    if seeds is not None:
        overrides = seeds.where(col("verdict").isin(ALLOW, BLOCK))
        seed_dfs.append(overrides.select(ascii_lower(col("host")), "verdict"))
    seed_dfs = (
        df.withColumn("authority", lit(priority))
        for priority, df in enumerate(seed_dfs)
    )
    resolved_verdict = F.max(struct("authority", "verdict"))["verdict"].alias("verdict")
    seeds = reduce(DataFrame.union, seed_dfs).groupBy("host").agg(resolved_verdict)
    hosts = classify_hosts(links, checkpoint(seeds.dropna()), settings)

    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", "host_verdict", lit(ALLOW)),
        "trust": coalesce("trust", lit(0.0)),
        "distrust": coalesce("distrust", lit(0.0)),
    }
    columns = {
        name: col("page")[name] for name in pages.drop(*new_columns).columns
    } | new_columns
    joined = join_lookup(parsed, hosts, "host")
    return joined.select(*(column.alias(name) for name, column in columns.items()))
