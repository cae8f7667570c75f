"""URL filters: path rules, then empirical-Bayes host reputation.

Rules decide the pages that they fit.  Their outcomes are also evidence on
the hosts: a host's share of blocked pages is estimated with a beta prior
centred on its registered domain, whose own share leans on its public suffix,
and that on all pages.  How strongly a level leans on the one above is
estimated from how much the rates below it vary.  A page that no rule fits is
blocked when even a low bound of its host's share is above the limit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.llm.batches import quoted, store, without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labels that, before a country code, form a public suffix with it.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
LEVELS = ["host", "domain", "suffix"]


class Rule(NamedTuple):
    """``where`` is a host and the start of a path, such as ``net/`` or ``a.org/en/``."""

    verdict: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.where.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; '' without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    return F.regexp_extract(host, rf"(?:^|\.)((?:(?:{SECOND_LEVEL})\.)?[a-z]{{2}}|[^.]*)$", 1)


def domain_of(host: Column) -> Column:
    """The public suffix and the label before it."""
    return F.regexp_extract(host, rf"((?:[^.]*\.)?(?:(?:(?:{SECOND_LEVEL})\.)?[a-z]{{2}}|[^.]*))$", 1)


def prior_strength(rates: DataFrame) -> Column:
    """Pages that the prior is worth, by the method of moments.

    ``rates`` has (pages, blocked, centre).  If rates vary no more than
    chance explains, the prior is worth 1000 pages.
    """
    chance = F.col("centre") * (1 - F.col("centre"))
    spread = F.sum(F.col("pages") * F.pow(F.col("blocked") / F.col("pages") - F.col("centre"), 2))
    expected, excess = F.sum(chance), F.sum((F.col("pages") - 1) * chance)
    share = F.try_divide(spread - expected, excess)
    return F.when(share > 0.001, F.least(F.lit(1000.0), 1 / share - 1)).otherwise(F.lit(1000.0))


def reputation(labelled: DataFrame, z: float = 1.645) -> dict[str, DataFrame]:
    """For each level a table (name, mean, bound) of the share of blocked pages.

    ``labelled`` has one row for each host with its labelled ``pages`` and how
    many of them are ``blocked``.  ``bound`` lies ``z`` standard deviations of
    the beta posterior below its mean.
    """
    host = labelled.select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"), "pages", "blocked")
    total = host.agg(F.coalesce(F.sum("pages"), F.lit(0)).alias("pages"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")).first()
    centre, above, out = (total["blocked"] + 0.5) / (total["pages"] + 1), None, {}
    for level in reversed(LEVELS):
        parent = LEVELS[LEVELS.index(level) + 1] if above is not None else None
        keys = [level, *([parent] if parent else [])]
        rates = host.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
        if parent:
            rates = rates.join(above.select(F.col("name").alias(parent), F.col("mean").alias("centre")), parent)
        else:
            rates = rates.withColumn("centre", F.lit(centre))
        strength = rates.agg(prior_strength(rates)).first()[0]
        a, n = F.col("centre") * strength + F.col("blocked"), F.col("pages") + F.lit(strength)
        mean = a / n
        above = rates.select(F.col(level).alias("name"), mean.alias("mean"), (mean - z * F.sqrt(mean * (1 - mean) / (n + 1))).alias("bound"))
        out[level] = above
    return out


def judge(df: DataFrame, rules: list[Rule], url: str = "url", limit: float = 0.5) -> DataFrame:
    """Add host, path, rule, reputation and verdict.

    ``rule`` is the longest one that fits, else null.  ``reputation`` is the
    low bound of the blocked share at the nearest level with evidence (host,
    domain, suffix), else null, which allows the page.  A null URL, or one
    without ``://``, has an empty host and path.  Existing columns of these
    names are replaced.
    """
    rows = without(df, ["host", "path", "rule", "reputation", "verdict"])
    link = F.col(quoted(url)).cast("string")
    rows = rows.select(F.struct("*").alias("row"), host_of(link).alias("host"), path_of(link).alias("path"))
    longest = sorted(rules, key=lambda r: (-len(r.where), r.where))
    fits = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.where).alias("where"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    ruled = rows.withColumn("rule", F.coalesce(*fits, F.lit(None).cast("struct<where: string, verdict: string>")))
    # All levels follow from one row for each host, so the pages are counted once.
    hosts = ruled.groupBy("host").agg(F.count("rule").alias("pages"), F.count_if(F.col("rule.verdict") == "block").alias("blocked"))
    hosts = store(hosts, "host-pages")
    known = reputation(hosts.where("pages > 0"))
    hosts = hosts.select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"))
    for level in LEVELS:
        hosts = hosts.join(known[level].select(F.col("name").alias(level), F.col("bound").alias(f"{level}_bound")), level, "left")
    hosts = hosts.select("host", F.coalesce(*[f"{level}_bound" for level in LEVELS]).alias("reputation"))
    verdict = F.coalesce("rule.verdict", F.when(F.col("reputation") > limit, "block").otherwise("allow"))
    return ruled.join(hosts, "host", "left").select(
        "row.*", "host", "path", F.col("rule.where").alias("rule"), "reputation", verdict.alias("verdict")
    )
