"""Judge addresses by rules and by the reputation of their hosts.

A host's share of bad pages is estimated by empirical Bayes. Labelled pages are
counted per host, registered domain and suffix; each level's beta prior has the
mean of the level above, and a weight fitted to how much the shares at that level
differ. A host with few labels thus leans on its domain and suffix. A page is
blocked if the lower bound of its host's share is above the limit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inciscreen.settings import materialize

#: (verdict, host, start of the path) of the standing rules.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MOST_BAD = 0.5
#: Standard deviations between the mean and the bound.
CAUTION = 1.64
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """Host with its port and user, A-Z lower-cased; empty without a `://`."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty without a `://`."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> Column:
    """Last two labels of a host, or three below a two-part suffix like `co.uk`."""
    found = F.regexp_extract(host, r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$", 1)
    return F.when(found != "", found).otherwise(host)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; nulls if none does."""
    rule = verdict = F.lit(None).cast("string")
    for decision, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        rule = F.when(fits, F.lit(site + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _prior_weight(groups: DataFrame) -> float:
    """Weight of the beta prior that fits how bad shares differ between groups with
    columns n and bad, by the method of moments."""
    row = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("bb")).first()
    if not row["k"] or row["k"] < 2:
        return 10.0
    share = row["bad"] / row["n"]
    noise = share * (1 - share)
    room = row["n"] - row["nn"] / row["n"] - (row["k"] - 1)
    if noise <= 0 or room <= 0:
        return 10.0
    between = row["bb"] - row["n"] * share * share
    alike = min(0.9, max(0.001, (between - (row["k"] - 1) * noise) / (noise * room)))
    return 1 / alike - 1


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(host, labelled, bad_share, bound) for every host of `pages` (page_id, host).
    `outcomes` has page_id and bad (boolean); nulls there are ignored."""
    marks = outcomes.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = pages.join(marks, "page_id", "left").groupBy("host").agg(F.count("bad").alias("n"), F.count_if(F.col("bad")).alias("bad"))
    domain = registered_domain(F.col("host"))
    known = materialize(hosts.select("host", domain.alias("domain"), "n", "bad"))
    suffix = F.when(F.col("domain").contains("."), F.expr("substr(domain, instr(domain, '.') + 1)")).otherwise(F.col("domain"))
    known = known.select("host", "domain", suffix.alias("suffix"), "n", "bad")
    total = known.agg(F.sum("n"), F.sum("bad")).first()
    known = known.withColumn("mean", F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2)))
    for level in LEVELS:
        groups = materialize(known.groupBy(level).agg(F.sum("n").alias("group_n"), F.sum("bad").alias("group_bad")))
        weight = _prior_weight(groups.select(F.col("group_n").alias("n"), F.col("group_bad").alias("bad")))
        mean = (weight * F.col("mean") + F.col("group_bad")) / (weight + F.col("group_n"))
        known = known.join(groups, level).withColumn("mean", mean).withColumn("weight", weight + F.col("group_n")).drop("group_n", "group_bad")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return known.select("host", F.col("n").alias("labelled"), F.col("mean").alias("bad_share"), (F.col("mean") - CAUTION * deviation).alias("bound"))


def judge(pages: DataFrame, outcomes: DataFrame, rules=RULES, most_bad: float = MOST_BAD) -> DataFrame:
    """Verdict on each row of `pages` (columns page_id and url).

    Returns page_id, host, path, rule (the longest one that fits, else null),
    verdict (the rule's; else block if the lower bound of the host's share of bad
    pages is above `most_bad`, allow if not), bad_share and bound. A null url or one
    without `://` has an empty host and path, and all such pages share a reputation.
    Repeated rows are judged alike; other columns are ignored."""
    rows = pages.select("page_id", url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path"))
    scores = materialize(host_reputation(rows, outcomes)).withColumnRenamed("host", "known_host")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.coalesce(verdict, F.when(F.col("bound") > most_bad, "block").otherwise("allow"))
    return rows.join(scores, F.col("host") == F.col("known_host"), "left").select("page_id", "host", "path", rule.alias("rule"), judged.alias("verdict"), "bad_share", "bound")
