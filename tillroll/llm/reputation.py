"""Filter URLs by rules and by the reputation of their hosts.

A host with few labelled pages says little by itself. Its rate of bad pages is drawn
toward that of its registered domain, the domain's toward its public suffix's, and the
suffix's toward the rate of all pages: each level is a beta prior for the next, as
strong as the level's own spread suggests. A host is blocked when even the lower bound
of its rate is high. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Public suffixes of two labels under which anyone can register a name.
TWO_LABEL_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "net.au", "org.au", "org.uk"]


#: Pages that a prior counts for at least.
LEAST_WEIGHT = 5


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def _suffix_and_domain(host: Column) -> tuple[Column, Column]:
    own = F.regexp_replace(host, r":\d*$|\.$", "")
    two = F.substring_index(own, ".", -2)
    long = two.isin(TWO_LABEL_SUFFIXES)
    return F.when(long, two).otherwise(F.substring_index(own, ".", -1)), F.when(long, F.substring_index(own, ".", -3)).otherwise(two)


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add ``alpha`` and ``beta``, the posterior of each group's bad rate, to groups with ``n``, ``bad`` and ``prior``.

    How far the groups' rates spread around their priors, beyond what chance
    explains, gives the weight of the prior in pages.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    spread, expected, extra = groups.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)), F.sum(chance), F.sum(chance * (F.col("n") - 1))).first()
    alike = min(1 / (1 + LEAST_WEIGHT), max(0.001, (spread - expected) / extra)) if extra else 1 / (1 + LEAST_WEIGHT)
    weight = (1 - alike) / alike
    return groups.withColumns({"alpha": F.col("prior") * weight + F.col("bad"), "beta": (1 - F.col("prior")) * weight + F.col("n") - F.col("bad")})


def _means(groups: DataFrame, level: str) -> DataFrame:
    return groups.select(level, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"))


def host_reputation(pages: DataFrame, deviations: float = 1.645) -> DataFrame:
    """``host``, ``n``, ``bad``, ``bad_rate`` and ``bad_rate_low`` for every host of ``pages`` (``host``, ``bad`` or null if unlabelled).

    ``bad_rate`` is the posterior mean, ``bad_rate_low`` lies ``deviations`` standard
    deviations below it. Hosts without a label have their domain's rate.
    """
    suffix, domain = _suffix_and_domain(F.col("host"))
    hosts = materialize(pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
                        .withColumns({"suffix": suffix, "domain": domain}), "hosts")
    labelled, bad = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit((bad + 0.5) / (labelled + 1))))
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*counts).join(_means(suffixes, "suffix"), "suffix"))
    found = _shrunk(hosts.join(_means(domains, "domain"), "domain"))
    weight = F.col("alpha") + F.col("beta")
    rate = F.col("alpha") / weight
    return found.select("host", "n", "bad", rate.alias("bad_rate"), (rate - deviations * F.sqrt(rate * (1 - rate) / (weight + 1))).alias("bad_rate_low"))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host, the rules for it or a domain above it, longest first."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct((-F.length("rule_host") - F.length("rule_path")).alias("order"), F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_path").alias("path"), "verdict")
    return (hosts.select("host", F.explode(above).alias("rule_host")).join(rules, "rule_host")
            .groupBy("host").agg(F.array_sort(F.collect_list(rule)).alias("rules")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: DataFrame, max_bad_rate: float = 0.5,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Give every page ``host``, ``path``, the ``rule`` that decides on it, if any, ``verdict`` and ``bad_rate``.

    ``outcomes`` has ``page`` and ``bad``, a boolean, for labelled pages. ``rules`` has ``rule_host``,
    ``rule_path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains where the page's path starts with the rule's; the longest decides.
    Without one, a page is blocked if its host's bad rate exceeds ``max_bad_rate``
    even at its lower bound. Null and odd URLs have an empty host, judged like any
    other. A repeated page is judged each time; conflicting outcomes of a page count
    as bad. Other columns of ``pages`` are left out.
    """
    host, path = url_parts(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    known = outcomes.where("bad is not null").groupBy("page").agg(F.max("bad").alias("bad"))
    hosts = host_reputation(rows.join(known, F.col("page_id") == F.col("page"), "left").select("host", "bad"))
    # Written first, so that Spark can split a host with very many pages in the join below.
    hosts = materialize(hosts.join(_rules_by_host(hosts.select("host"), rules), "host", "left"), "host-verdicts")
    fitting = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    own = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    return (rows.join(hosts, "host").withColumn("_rule", fitting)
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"), "bad_rate"))
