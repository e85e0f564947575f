"""URL filtering by rules and by the reputation of hosts.

Labelled page outcomes (good or bad) are counted per host, and each host's
rate of bad pages is shrunk through beta-binomial priors: the suffix's rate
leans on the overall rate, the registered domain's on its suffix's, the host's
on its domain's.  How strongly a level leans on the one above is estimated
from the data, by how much the rates within it differ.  A host is blocked when
even the lower bound of its posterior rate is above the accepted one, so a few
bad pages never block a host on their own.

Everything is DataFrame expressions.  Pages are counted where they are read;
what is shuffled and joined has one row per host.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of bad pages that is accepted of a host.
ACCEPTED_RATE = 0.3
#: Standard deviations between a posterior's mean and its lower bound.
BOUND_WIDTH = 1.645
#: A level's prior counts as at least and at most so many pages.
PRIOR_PAGES = (2.0, 1000.0)
#: Second-level names under which each country's registry takes registrations.
_REGISTRIES = {
    "ar": "com edu gob gov net org", "au": "asn com edu gov id net org", "br": "com edu gov net org",
    "cn": "ac com edu gov net org", "co": "com edu gov net org", "cy": "ac com gov net org", "eg": "com edu gov net org",
    "hk": "com edu gov idv net org", "id": "ac co go or sch web", "il": "ac co gov muni net org",
    "in": "ac co edu firm gen gov ind net org res", "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or",
    "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov net org", "ng": "com edu gov net org",
    "nz": "ac co geek gen govt iwi maori net org school", "pe": "com edu gob net org", "ph": "com edu gov net org",
    "pk": "com edu gov net org", "pl": "com edu gov net org", "sa": "com edu gov net org", "sg": "com edu gov net org per",
    "th": "ac co go in net or", "tr": "bel com edu gen gov k12 net org web", "tw": "com edu gov idv net org",
    "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc police sch", "ve": "co com edu gob net org",
    "vn": "com edu gov net org", "za": "ac co gov law net org web",
}
#: Suffixes of two labels; all others have one.
LONG_SUFFIXES = [f"{name}.{country}" for country, names in _REGISTRIES.items() for name in names.split()]


class Rule(NamedTuple):
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` (host and path) and ``verdict``; null if none fits.

    Of equally long rules the one with the longer host counts.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        made = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, made).otherwise(found)
    return found


def _posterior(level: DataFrame, above: Column) -> DataFrame:
    """Add ``rate`` and ``weight`` to rows with counts ``n`` and ``bad``, given the mean ``above`` of their prior.

    The prior's weight in pages comes from the method of moments: the spread
    of observed rates around their priors beyond what chance explains.
    """
    n, bad = F.col("n"), F.col("bad")
    level = level.withColumn("above", above)
    chance = F.col("above") * (1 - F.col("above"))
    spread = level.where(n > 0).agg(
        F.sum(n * F.pow(bad / n - F.col("above"), 2)).alias("seen"),
        F.sum(chance).alias("expected"),
        F.sum(n * chance).alias("scale"),
        F.count("*").alias("groups"),
    )
    extra = F.greatest((F.col("seen") - F.col("expected")) / F.nullif("scale", F.lit(0.0)), F.lit(1e-9))
    least, most = PRIOR_PAGES
    pages = F.coalesce(F.greatest(F.lit(least), F.least(F.lit(most), 1 / extra - 1)), F.lit(most))
    return (
        level.withColumn("pages", spread.select(pages.alias("pages")).scalar())
        .withColumn("weight", F.col("pages") + n)
        .withColumn("rate", (F.col("above") * F.col("pages") + bad) / F.col("weight"))
        .drop("above", "pages")
    )


def host_reputation(outcomes: DataFrame, host: str = "host", bad: str = "bad") -> DataFrame:
    """One row per host: ``n`` labelled pages, ``bad`` ones, posterior ``rate`` and its ``lower`` bound.

    ``bad`` is 1 or true for a bad page, 0 or false for a good one, null for a
    page without label.  A null host counts as the empty one.
    """
    parts = F.split(F.col("host"), r"\.")
    suffix_labels = F.when(F.substring_index("host", ".", -2).isin(LONG_SUFFIXES), 2).otherwise(1)
    hosts = (
        outcomes.select(F.coalesce(F.col(host), F.lit("")).alias("host"), F.col(bad).cast("long").alias("bad"))
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("suffix", F.array_join(F.slice(parts, F.greatest(F.size(parts) - suffix_labels + 1, F.lit(1)), 2), "."))
        .withColumn("domain", F.array_join(F.slice(parts, F.greatest(F.size(parts) - suffix_labels, F.lit(1)), 3), "."))
    )
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    overall = hosts.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("overall"))
    suffixes = _posterior(hosts.groupBy("suffix").agg(*counts), overall.scalar()).select(
        "suffix", F.col("rate").alias("suffix_rate")
    )
    domains = _posterior(
        hosts.groupBy("suffix", "domain").agg(*counts).join(suffixes, "suffix"), F.col("suffix_rate")
    ).select("domain", F.col("rate").alias("domain_rate"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return _posterior(hosts.join(domains, "domain"), F.col("domain_rate")).select(
        "host", "n", "bad", "rate", F.greatest(F.lit(0.0), F.col("rate") - BOUND_WIDTH * deviation).alias("lower")
    )


def judge_urls(
    pages: DataFrame, rules: list[Rule], reputation: DataFrame, url: str = "url", accepted: float = ACCEPTED_RATE
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    A fitting rule decides; else the host's reputation does.  A host that
    ``reputation`` lacks is allowed.  Columns of those names are replaced.
    """
    blocked = reputation.where(F.col("lower") > accepted).select(F.col("host").alias("blocked_host"))
    added = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    )
    found = added.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    other = F.when(F.col("blocked_host").isNull(), "allow").otherwise("block")
    return (
        found.join(blocked, found["host"] == blocked["blocked_host"], "left")
        .withColumns({"rule": F.col("matched.rule"), "verdict": F.coalesce(F.col("matched.verdict"), other)})
        .drop("matched", "blocked_host")
    )
