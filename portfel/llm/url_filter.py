"""Judges web pages by URL rules, and the rest by trust that spreads over the host graph.

Hosts are joined by the links of their pages, and to the domain above them unless strangers share
that domain; linked hosts and domains without pages of their own take part. Trust starts at hosts whose pages rules mostly allow and follows
links; distrust starts at hosts whose pages rules mostly block and follows links
backwards, to hosts that point there. Both are personalised PageRanks. A page without a rule is blocked
if its host has more distrust than trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfel.llm.common import Workspace, small_or_shuffled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# host, path and verdict. A rule covers subdomains, and the longest that fits decides.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
# Domains under which anyone can register: general names below a country's, and those with more subdomains than one owner has.
REGISTRIES = r"^(ac|co|com|edu|gob|gov|gouv|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}$"
SUBDOMAINS = 100
DAMPING = 0.85
# Trust has settled when so little of it, of 1 in all, moved in the last rounds.
SETTLED = 0.01
ROUNDS_AT_ONCE = 4
# Share of trust in a host's trust and distrust from which its pages pass.
LEAST_TRUST = 0.5


def _host(url: F.Column) -> F.Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def _path(url: F.Column) -> F.Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents(host: str) -> F.Column:
    """A host and the domains above it, longest first."""
    labels = F.split(host, "\\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _ruled(pages: DataFrame, hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds the longest rule that fits each page, and its verdict."""
    fits = (hosts.select("host", F.explode(_parents("host")).alias("of"))
            .join(rules, F.col("of") == F.col("rule_host"))
            .groupBy(F.col("host").alias("ruled_host")).agg(F.collect_set(F.struct(
                (F.length("rule_host") + F.length("rule_path")).alias("size"), "rule_host", "rule_path", "verdict")).alias("rules")))
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    return (pages.join(fits, F.col("host") == F.col("ruled_host"), "left")
            .withColumn("best", F.array_max(fitting)).drop("rules", "ruled_host"))


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, links) between hosts, with or without pages of their own. ``pages`` has host and html.

    Every host is tied to the domain above it, both ways, but not to a top-level or other shared domain.
    """
    links = F.regexp_extract_all("html", F.lit("(?i)(?:href|src)\\s*=\\s*[\"']?\\s*(?:https?:)?//([^/?#\"'\\s>]+)"), F.lit(1))
    found = (pages.where("host != ''").select(F.col("host").alias("src"), F.explode_outer(F.array_distinct(links)).alias("dst"))
             .withColumn("dst", F.translate("dst", UPPER, LOWER))
             .groupBy("src", "dst").agg(F.count("*").alias("links")))
    # Numeric addresses have no domain above them.
    named = (found.select(F.explode(F.array("src", "dst")).alias("host")).distinct()
             .where("host is not null and not host rlike '^[0-9.]+(:[0-9]*)?$'"))
    above = F.filter(_parents("host"), lambda h: F.contains(h, F.lit(".")) & ~h.rlike(REGISTRIES))
    ties = (named.select(above.alias("above")).where("size(above) > 1")
            .select(F.explode(F.expr("transform(sequence(1, size(above) - 1), i -> struct(above[i - 1] as src, above[i] as dst))")).alias("tie"))
            .select("tie.*").distinct().withColumn("links", F.lit(1).cast("long")))
    shared = ties.groupBy("dst").agg(F.count("*").alias("below")).where(F.col("below") > SUBDOMAINS)
    ties = ties.join(shared, "dst", "left_anti").select("src", "dst", "links")
    both = ties.union(ties.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links"))
    return found.where("src != dst").union(both).groupBy("src", "dst").agg(F.sum("links").alias("links"))


def host_trust(work: Workspace, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) of the hosts that either reaches, however far they are from a seed.

    ``seeds`` has host, and allowed and blocked, the pages by which it is trusted or distrusted.
    """
    total = seeds.agg(F.sum("allowed"), F.sum("blocked")).first()
    start = work.keep(seeds.select("host", (F.col("allowed") / F.lit(float(total[0] or 1))).alias("trust"),
                                   (F.col("blocked") / F.lit(float(total[1] or 1))).alias("distrust")), "rank 0")
    sums = lambda by: edges.groupBy(F.col(by).alias("of")).agg(F.sum("links").alias("all"))
    part = lambda src, dst, trust: (edges.join(sums(src), F.col(src) == F.col("of")).select(
        F.col(src).alias("host"), F.col(dst).alias("to"), (F.col("links") / F.col("all")).alias("part"), F.lit(trust).alias("forward")))
    steps = work.keep(part("src", "dst", True).union(part("dst", "src", False)), "steps")
    rank, last, reached, k = start, start, -1, 0
    while True:
        k += 1
        moved = (rank.join(steps, "host").select(
            F.col("to").alias("host"),
            F.when(F.col("forward"), F.col("trust") * F.col("part") * DAMPING).otherwise(0.0).alias("trust"),
            F.when(~F.col("forward"), F.col("distrust") * F.col("part") * DAMPING).otherwise(0.0).alias("distrust")))
        again = start.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "distrust")])
        rank = moved.union(again).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if k % ROUNDS_AT_ONCE:
            continue
        rank = work.keep(rank, f"rank {k}")
        change = (rank.union(last.select("host", -F.col("trust"), -F.col("distrust"))).groupBy("host")
                  .agg(F.abs(F.sum("trust")).alias("trust"), F.abs(F.sum("distrust")).alias("distrust"))
                  .agg(F.sum("trust"), F.sum("distrust")).first())
        before, reached = reached, rank.agg(F.count_if(F.col("trust") > 0) + F.count_if(F.col("distrust") > 0)).first()[0]
        if reached == before and max(change[0] or 0, change[1] or 0) < SETTLED:
            return rank
        last = rank


def judge_pages(spark: SparkSession, pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES,
                least_trust: float = LEAST_TRUST) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust), one row per row of ``pages``.

    Needs page_id, url and html. A url that is null or has no ``://`` has an empty host and
    path, no rule, and passes. A host that neither trust nor distrust reaches passes, with trust null.
    """
    work = Workspace(spark, "pages")
    read = pages.select("page_id", _host(F.col("url")).alias("host"), _path(F.col("url")).alias("path"), "html")
    hosts = work.keep(read.where("host != ''").select("host").distinct(), "hosts")
    listed = spark.createDataFrame(list(rules), "rule_host string, rule_path string, verdict string")
    ruled = work.keep(_ruled(read.drop("html"), hosts, listed), "ruled")
    verdict = F.col("best.verdict")
    seeds = (ruled.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), *[F.count_if(verdict == v).alias(v) for v in ("allow", "block")])
        .select("host", *[F.when(2 * F.col(v) >= F.col("pages"), F.col(v)).otherwise(0).alias(name)
                          for v, name in (("allow", "allowed"), ("block", "blocked"))])
        .where("allowed + blocked > 0"))
    edges = work.keep(host_edges(read), "edges")
    # A host without pages counts as one page if a rule for the whole host decides it.
    others = work.keep(edges.select(F.col("src").alias("host")).union(edges.select("dst")).distinct()
                       .join(hosts, "host", "left_anti").withColumn("path", F.lit("/")), "others")
    more = (_ruled(others, others, listed).where(verdict.isNotNull())
            .select("host", *[(verdict == v).cast("long").alias(name) for v, name in (("allow", "allowed"), ("block", "blocked"))]))
    trust = host_trust(work, edges, work.keep(seeds.union(more), "seeds"))
    share = trust.select(F.col("host").alias("of"), F.try_divide("trust", F.col("trust") + F.col("distrust")).alias("trust"))
    by_host = F.when(F.col("trust") < least_trust, "block").otherwise("allow")
    return (ruled.join(small_or_shuffled(share), F.col("host") == F.col("of"), "left")
            .select("page_id", "host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"),
                    F.coalesce(verdict, by_host).alias("verdict"), "trust"))
