"""URL filter: written rules first, then the reputation of the host.

A host's share of bad pages is estimated from labelled pages.  Few labels say
little, so each estimate is drawn towards its parent's: the host's towards its
registered domain's, the domain's towards its suffix's, and the suffix's towards
the share over all pages.  A parent's estimate leaves out the labels of the child
it serves, so no label counts twice.  How strongly is learned from the data, by the spread
between groups (beta-binomial, method of moments).  A host is blocked when even
the lower bound of its share exceeds the limit.  A host without labels has the
estimate of its domain.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of bad pages above which a host is blocked, and the one-sided 95% bound.
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645
# Limits of a prior's weight, in labelled pages.
WEAKEST, STRONGEST = 1.0, 10_000.0
# Common suffixes of more than one part under which domains are registered, by country.
REGISTRIES = {
    "ar": "com edu gob net org", "au": "com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "hk": "com edu gov net org", "id": "ac co go or sch web", "il": "ac co gov net org", "in": "ac co firm gen gov ind net org",
    "jp": "ac ad co ed go gr lg ne or", "kr": "ac co go ne or re", "mx": "com edu gob net org", "my": "com edu gov net org",
    "nz": "ac co govt net org school", "sg": "com edu gov net org", "th": "ac co go in or", "tr": "com edu gov net org",
    "tw": "com edu gov idv net org", "uk": "ac co gov ltd me net nhs org plc police sch", "vn": "com edu gov net org",
    "za": "ac co gov net org web",
}
LONG_SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in REGISTRIES.items() for kind in kinds.split())


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains, for paths with the given start."""

    verdict: str
    host: str
    path: str = ""


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def domain_and_suffix(hosts: DataFrame, suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """``hosts`` with the registered ``domain`` of each ``host`` and the ``suffix`` it is registered under.

    ``suffixes`` may be the whole public suffix list, with its ``*.`` and ``!`` entries; the last
    part of a name is always a suffix.  Ports and user names don't count.  An IP
    address is its own domain and suffix.
    """
    entries = [(s.lstrip("!*").lstrip("."), int(s.startswith("*")) - int(s.startswith("!"))) for s in suffixes]
    deepest = max((entry.count(".") + 1 for entry, _ in entries), default=1)
    known = F.broadcast(hosts.sparkSession.createDataFrame(entries, "_entry string, _more int"))
    name = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    address = name.rlike(r"^\[|^[0-9]+(\.[0-9]+){3}$")

    def tail(length: Column) -> Column:
        return F.array_join(F.slice("_parts", -length, length), ".")

    tails = hosts.withColumn("_parts", F.when(address, F.array(name)).otherwise(F.split(name, r"\."))).withColumn(
        "_length", F.explode(F.sequence(F.lit(1), F.least(F.size("_parts"), F.lit(deepest)))))
    exception, length = F.col("_more") < 0, F.col("_length") + F.col("_more")
    return tails.join(known, tail(F.col("_length")) == F.col("_entry"), "left").groupBy(*hosts.columns, "_parts").agg(
        F.coalesce(F.max(F.when(exception, length)), F.max(F.when(length <= F.size("_parts"), length)), F.lit(1))
        .alias("_length")).select(
        *hosts.columns, tail(F.col("_length")).alias("suffix"),
        tail(F.least(F.col("_length") + 1, F.size("_parts"))).alias("domain"))


def _prior(groups: DataFrame) -> tuple[float, float]:
    """Mean and weight of the beta distribution that the groups' shares come from."""
    known = groups.where("labelled > 0")
    n, bad, squares, count, spread = known.agg(
        F.sum("labelled"), F.sum("bad"), F.sum(F.col("labelled") * F.col("labelled")), F.count(F.lit(1)),
        F.sum(F.col("bad") * F.col("bad") / F.col("labelled"))).first()
    if not n:
        return 0.0, STRONGEST
    mean = bad / n
    within = mean * (1 - mean)
    free = n - squares / n
    between = (spread - n * mean * mean - (count - 1) * within) / free if free > 0 else 0.0
    weight = within / between - 1 if between > 0 else STRONGEST
    return mean, min(max(weight, WEAKEST), STRONGEST)


def host_reputations(outcomes: DataFrame, max_bad_share: float = MAX_BAD_SHARE,
                     suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """``(host, bad_share, least_bad_share, blocked)`` from ``(host, labelled, bad)`` counts."""
    hosts = domain_and_suffix(outcomes.where("host != ''"), suffixes)
    counts = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    overall, suffix_weight = _prior(suffixes)
    _, domain_weight = _prior(domains)
    _, host_weight = _prior(hosts)

    def drawn(bad: Column, labelled: Column, mean: Column, weight: float) -> Column:
        return (bad + weight * mean) / (labelled + weight)

    whole = suffixes.select("suffix", F.col("labelled").alias("_all"), F.col("bad").alias("_all_bad"))
    by_domain = domains.join(whole, "suffix").select(
        "domain", F.col("labelled").alias("_domain"), F.col("bad").alias("_domain_bad"),
        drawn(F.col("_all_bad") - F.col("bad"), F.col("_all") - F.col("labelled"), F.lit(overall), suffix_weight)
        .alias("suffix_share"))
    domain_share = drawn(F.col("_domain_bad") - F.col("bad"), F.col("_domain") - F.col("labelled"),
                         F.col("suffix_share"), domain_weight)
    share = F.col("bad_share")
    deviation = F.sqrt(share * (1 - share) / (F.col("labelled") + host_weight + 1))
    return (hosts.join(by_domain, "domain").withColumn("bad_share", drawn(
        F.col("bad"), F.col("labelled"), domain_share, host_weight))
            .withColumn("least_bad_share", F.greatest(share - BOUND_DEVIATIONS * deviation, F.lit(0.0)))
            .select("host", "bad_share", "least_bad_share",
                    (F.col("least_bad_share") > max_bad_share).alias("blocked")))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: list[Rule],
                max_bad_share: float = MAX_BAD_SHARE, suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``labels`` says of pages, by ``page_id``, whether they are ``bad``; a page
    labelled more than once is bad if any label says so.  A URL that is NULL or has
    no ``://`` has an empty host, which has no reputation and is allowed.
    """
    judged = labels.where("page_id is not null and bad is not null").groupBy("page_id").agg(
        F.max(F.col("bad").cast("long")).alias("bad"))
    read = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    outcomes = read.join(judged, "page_id", "left").groupBy("host").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    blocked = host_reputations(outcomes, max_bad_share, suffixes).where("blocked").select("host", "blocked")
    found = read.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    return found.join(blocked, "host", "left").select(
        "page_id", "host", "path", "_rule.rule",
        F.coalesce("_rule.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"))
