"""Filter urls by rules and by the reputation of their hosts.

Hosts without many labelled pages borrow from the registered domain above
them, and that from its suffix: each level's rate of bad pages is the prior of
the level below (empirical Bayes with beta-binomial shrinkage). A host without
any is judged by the levels above it alone. A url is
blocked only when even the lower bound of its host's rate is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from promolens.operators.joins import left_join

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Second labels under which most countries register names, as in co.uk or com.sg.
COUNTRY_SECOND_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "mil", "ne", "net", "nom", "or", "org", "sch")
#: Domains whose subdomains belong to different people.
HOSTING_SUFFIXES = ("appspot.com", "azurewebsites.net", "blogspot.com", "cloudfront.net", "firebaseapp.com", "github.io",
                    "gitlab.io", "herokuapp.com", "netlify.app", "pages.dev", "readthedocs.io", "vercel.app", "web.app",
                    "wordpress.com")
#: An IPv4 address, or an IPv6 address in brackets.
ADDRESS = r"^(\d{1,3}(\.\d{1,3}){3}|\[.*\])$"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z
    lower-cased; empty without a `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def read_suffixes(spark: SparkSession, path: str) -> list[str]:
    """The rules of a public suffix list: one per line, `//` before comments.
    Such a list has about ten thousand."""
    lines = spark.read.text(path).select(F.lower(F.regexp_extract("value", r"^\s*(\S+)", 1)).alias("rule"))
    return [r.rule for r in lines.where("rule != '' and not startswith(rule, '//')").distinct().collect()]


def with_levels(rows: DataFrame, suffixes: Sequence[str] | None = None) -> DataFrame:
    """Add `domain`, the registered name of `host`, and its `suffix`, under
    which names are registered. A numeric address is its own domain and suffix.

    `suffixes` are rules of the public suffix list, `*.` and `!` included; the
    longest that fits counts, else the last label. Without them, the second labels
    that are usual in countries and some hosting domains are known."""
    bare = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    tail = lambda n: F.substring_index(F.col("_bare"), ".", -n)
    if suffixes is None:
        country = F.substring_index(tail(2), ".", 1).isin(*COUNTRY_SECOND_LABELS) & (F.length(tail(1)) == 2)
        length = F.when(country | tail(2).isin(*HOSTING_SUFFIXES), 2).otherwise(1)
    else:
        plain = [s for s in suffixes if s[:1] not in "*!"]
        wild = [s[2:] for s in suffixes if s.startswith("*.")]
        exceptions = [s[1:] for s in suffixes if s.startswith("!")]
        longest = 1 + max([s.count(".") for s in suffixes], default=0)
        fits = [F.when(tail(n).isin(exceptions), n - 1).when(
            (F.size("_labels") >= n) & (tail(n).isin(plain) | tail(n - 1).isin(wild)), n) for n in range(longest, 1, -1)]
        length = F.coalesce(*fits, F.lit(1))
    last = lambda n: F.when(F.col("_bare").rlike(ADDRESS), F.col("_bare")).otherwise(
        F.array_join(F.slice("_labels", -F.least(n, F.size("_labels")), F.least(n, F.size("_labels"))), "."))
    return (rows.withColumn("_bare", bare).withColumn("_labels", F.split("_bare", r"\.")).withColumn("_n", length)
            .withColumn("suffix", last(F.col("_n"))).withColumn("domain", last(F.col("_n") + 1))
            .drop("_bare", "_labels", "_n"))


def rule_for(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits `host` and `path`, as a struct of its length,
    text and verdict. Rules are pairs such as ("block", "example.org/es/")."""
    fits = []
    for verdict, rule in rules:
        if verdict not in ("allow", "block") or "/" not in rule:
            raise ValueError(f"a rule is allow or block and a host with a path: {verdict} {rule}")
        host, _, path = rule.partition("/")
        of_host = (F.col("host") == host.lower()) | F.col("host").endswith("." + host.lower())
        fits.append(F.when(of_host & F.col("path").startswith("/" + path), F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(*fits, none) if fits else none


def reputations(outcomes: DataFrame, hosts: DataFrame, least_strength: float = 2.0,
                suffixes: Sequence[str] | None = None) -> DataFrame:
    """For each host of `outcomes` (`host` and `bad`, 0 or 1) and of `hosts`
    (`host`): the beta posterior `a`, `b` of its rate of bad pages, given the
    levels above it.

    A prior is worth as many pages as the rates of a level's members agree,
    by the method of moments, and at least `least_strength`. Where a name has no
    labelled page of its own, it is worth no more than is known of the level above."""
    labelled = outcomes.where(F.col("bad").isNotNull()).select("host", F.lit(1).alias("n"), F.col("bad").alias("s"))
    asked = hosts.select("host", F.lit(0).alias("n"), F.lit(0).alias("s"))
    counts = with_levels(labelled.union(asked).groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), suffixes).checkpoint()
    total = counts.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    prior = (total.s + 1) / (total.n + 2) if total.n else 0.5
    levels = counts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).withColumns(
        {"m": F.lit(prior), "above": F.lit(float((total.n or 0) + 2))})
    for level in ("suffix", "domain", "host"):
        strength = levels.where("n > 0").agg(_strength().alias("k")).first().k
        k = max(least_strength, min(strength if strength is not None else least_strength, 1e6))
        worth = F.when(F.col("n") > 0, F.lit(float(k))).otherwise(F.least(F.lit(float(k)), "above"))
        own = levels.select(level, (F.col("m") * worth + F.col("s")).alias("a"),
                            ((1 - F.col("m")) * worth + F.col("n") - F.col("s")).alias("b"))
        if level == "host":
            return own
        below = {"suffix": "domain", "domain": "host"}[level]
        levels = (counts.groupBy(below, level).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
                  .join(own, level).withColumn("above", F.col("a") + F.col("b"))
                  .select(below, "n", "s", (F.col("a") / F.col("above")).alias("m"), "above"))
    raise AssertionError("unreachable")


def _strength() -> Column:
    """Pages that the prior `m` is worth, from how far the members' rates s / n
    spread around it beyond what their numbers of pages explain."""
    noise = F.col("m") * (1 - F.col("m"))
    excess = F.sum((F.col("s") / F.col("n") - F.col("m")) ** 2 * F.col("n") - noise)
    weight = F.sum((F.col("n") - 1) * noise)
    return F.when(excess > 0, weight / excess - 1).otherwise(F.lit(1e6))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (), key: str = "page_id",
                url: str = "url", most_bad: float = 0.5, deviations: float = 2.0,
                suffixes: Sequence[str] | None = None) -> DataFrame:
    """Each page's key, `host`, `path`, the `rule` that decides or null, the
    expected rate of bad pages on its host (`bad_rate`), the lower bound of it
    (`bad_at_least`) and the `verdict`, allow or block.

    `outcomes` has `url` and `bad` (0, 1 or null) of labelled pages. A rule's
    verdict holds first. Without one, a page is blocked when the bound,
    `deviations` standard deviations below the mean, exceeds `most_bad`. Hosts
    without labels have the rate of their domain, else of its suffix, else of all
    pages; `suffixes` tells what a domain is (see `with_levels`). Urls without a host are allowed. Repeated rows keep a verdict each;
    other columns are left out.
    """
    parsed = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    seen = outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("long").alias("bad"))
    known = reputations(seen.where("host != ''"), parsed.where("host != ''"), suffixes=suffixes).withColumnRenamed("host", "known_host").checkpoint()
    size = F.col("a") + F.col("b")
    mean = F.col("a") / size
    judged = (left_join(parsed, known, "host", "known_host").withColumn("bad_rate", mean)
              .withColumn("bad_at_least", F.greatest(F.lit(0.0), mean - deviations * F.sqrt(mean * (1 - mean) / (size + 1))))
              .withColumn("fit", rule_for(rules)))
    own = F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", own).alias("verdict"), "bad_rate", "bad_at_least")
