"""Judge page URLs by rules, and hosts without a rule by the company they keep.

Rules for a host and path decide their pages. All other pages are judged by
their host's place in the link graph: trust flows from trusted hosts along
their links, and distrust flows against the links, from blocked hosts to those
that link to them. Both are personalised PageRanks over host edges.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.storage import written

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """``verdict`` for paths that start with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """``(name, verdict)`` of the longest rule that fits, else null; the first of equal length wins."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Links between different hosts, ``(src, dst, n)``, from a table with ``host`` and the page's HTML.

    Absolute and protocol-relative ``href`` values count; relative ones stay on
    their host.
    """
    target = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
    hosts = F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(target), F.lit(1)))
    links = pages.select(F.col("host").alias("src"), F.explode(hosts).alias("dst")).select("src", _lower(F.col("dst")).alias("dst"))
    return links.where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, max_steps: int = 50) -> DataFrame:
    """Trust and distrust of every host they reach: ``(kind, host, score)``.

    ``seeds`` has ``(kind, host)``, kind being ``allow`` or ``block``. A score is a
    personalised PageRank that restarts at the kind's seeds; the scores of a
    kind sum to 1 at most, as hosts without further links keep nothing.
    Steps end when the scores of both kinds together move by less than
    ``tolerance``, which damping reaches within ``max_steps``.
    """
    weight = lambda a: F.col("n") / F.sum("n").over(Window.partitionBy(a))
    forward = links.select(F.lit(ALLOW).alias("kind"), F.col("src").alias("host"), F.col("dst").alias("next"), weight("src").alias("w"))
    against = links.select(F.lit(BLOCK).alias("kind"), F.col("dst").alias("host"), F.col("src").alias("next"), weight("dst").alias("w"))
    edges = written(forward.union(against), "host-edges")
    start = seeds.distinct().select("kind", "host", (1 / F.count("*").over(Window.partitionBy("kind"))).alias("score"))
    start = written(start, "host-seeds")
    scores = start
    for _ in range(max_steps):
        moved = scores.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") * F.col("w") * damping).alias("score"), F.lit(0.0).alias("old"))
        restart = start.select("kind", "host", F.col("score") * (1 - damping), F.lit(0.0))
        both = moved.union(restart).union(scores.select("kind", "host", F.lit(0.0), F.col("score")))
        new = written(both.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("old").alias("old")), "host-scores")
        change = new.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        scores = new.select("kind", "host", "score")
        if change < tolerance:
            break
    return scores


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html", seed_share: float = 0.5) -> DataFrame:
    """``(id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    The longest fitting rule decides. Hosts with more than ``seed_share`` of their
    pages under allowing or blocking rules are the trusted or blocked seeds. A
    page without a rule is blocked if its host has gathered more distrust than
    trust, and allowed otherwise, so a host nothing is known about is allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed.
    Null HTML has no links. Rows may repeat; each gets its verdict. ``rules`` are
    part of the query plan and should number some hundreds at most.
    """
    host, path = url_parts(F.col(url_col))
    p = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    p = p.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda kind: F.avg(F.when(F.col("rule.verdict") == kind, 1.0).otherwise(0.0)) > seed_share
    hosts = p.where("host <> ''").groupBy("host").agg(share(ALLOW).alias(ALLOW), share(BLOCK).alias(BLOCK))
    kind = F.when(F.col(ALLOW), ALLOW).when(F.col(BLOCK), BLOCK)
    seeds = hosts.select(kind.alias("kind"), "host").where("kind is not null")
    scores = propagate(host_links(p), seeds)
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    known = scores.groupBy(F.col("host").alias("h")).agg(total(ALLOW).alias("trust"), total(BLOCK).alias("distrust"))
    out = p.drop("html").join(known, F.col("host") == F.col("h"), "left")
    verdict = F.coalesce("rule.verdict", F.when(F.col("distrust") > F.col("trust"), BLOCK).otherwise(ALLOW))
    none = F.lit(0.0)
    return out.select(
        F.col("id").alias(id_col), "host", "path", F.col("rule.name").alias("rule"), verdict.alias("verdict"),
        F.coalesce("trust", none).alias("trust"), F.coalesce("distrust", none).alias("distrust"),
    )
