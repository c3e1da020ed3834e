"""URL filtering by fixed rules and by token combinations mined from labels.

Frequent combinations of URL tokens come from FP-growth on labelled URLs; those
that foretell a bad page with enough confidence and support become rules, unless
a part of the combination foretells it as well. Each rule is filed under its
rarest token, so a URL is compared only with rules that share such a token.
Only DataFrame functions and Spark ML run here, no Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytetally.llm.staging import Workspace
from bytetally.operators.enrich import broadcast_if_small

BAD = "=bad"            # the label as an item; no token holds "="
LEAST_URLS = 8          # labelled URLs with the tokens and the label, in a table of any size
CONFIDENCE = 0.7
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    place = F.instr(url, "://")
    return F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct words of the host, path and query names; numbers are left out."""
    rest = F.translate(F.coalesce(_after_scheme(url), F.lit("")), _UPPER, _LOWER)
    host = F.transform(F.split(F.regexp_extract(rest, "^[^/?#]*", 0), "[.]"), lambda t: F.concat(F.lit("host:"), t))
    words = F.split(F.regexp_replace(F.regexp_replace(rest, "^[^/?#]*", ""), "=[^&#]*", "="), "[^\\p{L}]+")
    host_words = F.split(F.regexp_extract(rest, "^[^/?#]*", 0), "[^\\p{L}]+")
    tokens = F.array_distinct(F.concat(host, words, host_words))
    return F.filter(tokens, lambda t: (t != "") & (t != "host:"))


def _items(seen: DataFrame, total: int) -> DataFrame:
    """``(item, tokens, urls, bads)``: tokens that occur in exactly the same URLs are one item.

    Otherwise each of the many parts of a long slug would be a combination of its own.
    Only what is in enough bad URLs counts, and not what is in all URLs.
    """
    same = [F.bit_xor(F.xxhash64("row", F.lit(seed))).alias(f"mark_{seed}") for seed in range(2)]
    tokens = seen.groupBy("token").agg(F.count("*").alias("urls"), F.sum("bad").alias("bads"), *same)
    return (tokens.where((F.col("bads") >= LEAST_URLS) & (F.col("urls") < total)).groupBy("urls", "bads", "mark_0", "mark_1")
            .agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
            .select("item", "tokens", "urls", "bads"))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``(items, confidence, key)`` from ``labelled(url, bad)``; ``bad`` is 0 or 1.

    A URL matches a rule if it has a token of each of its ``items``; ``key`` is the
    rarest of them. Rows without a url or label don't count. Tokens that foretell a bad
    page by themselves are rules at once and leave the search for combinations, since
    no combination with them could add anything.
    """
    work = Workspace(labelled.sparkSession, "url-rules")
    rows = work.keep(labelled.where("url is not null and bad is not null").select(
        F.monotonically_increasing_id().alias("row"), url_tokens(F.col("url")).alias("tokens"), F.col("bad").cast("long").alias("bad")), "labelled")
    seen = rows.select("row", "bad", F.explode("tokens").alias("token"))
    items = work.keep(_items(seen, rows.count()), "items")
    confidence = F.col("bads") / F.col("urls")
    alone = items.where(confidence >= CONFIDENCE).select(
        F.array("tokens").alias("items"), confidence.alias("confidence"), F.col("tokens").alias("key"))
    mixed = items.where(confidence < CONFIDENCE)
    baskets = work.keep(seen.join(mixed.select(F.col("item").alias("token")), "token").groupBy("row", "bad").agg(
        F.collect_list("token").alias("items")), "baskets")
    support = min(1.0, (LEAST_URLS - 0.5) / max(baskets.count(), 1))    # half a URL less, as Spark rounds the count up
    labels = F.when(F.col("bad") == 1, F.array_append("items", F.lit(BAD))).otherwise(F.col("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=CONFIDENCE).fit(baskets.select(labels.alias("items")))
    found = (model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
             .select(F.col("antecedent").alias("rule"), "confidence"))
    combined = (found.withColumn("item", F.explode("rule")).join(mixed, "item").groupBy("rule", "confidence")
                .agg(F.collect_list("tokens").alias("items"), F.min(F.struct("urls", "item", "tokens"))["tokens"].alias("key")))
    combined = work.keep(combined, "combinations")
    implied = (_matches(combined.select(F.col("rule").alias("tokens")), combined)
               .where(F.size("items") < F.size("tokens")).select(F.col("tokens").alias("rule")).distinct())
    return work.keep(alone.unionByName(combined.join(implied, "rule", "left_anti").drop("rule")), "rules")


def _matches(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, items)`` for each rule of whose items the set has a token each."""
    filed = rules.select(F.explode("key").alias("token"), "items")
    return (sets.withColumn("token", F.explode("tokens")).join(filed, "token")
            .where(F.forall("items", lambda item: F.arrays_overlap(item, F.col("tokens")))).drop("token"))


def _fixed(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of the rules ``domain/path`` that fits, or null."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)

    return reduce(lambda rest, rule: F.when(fits(rule), rule).otherwise(rest), sorted(rules, key=len), F.lit(None).cast("string"))


def judge_urls(urls: DataFrame, fixed: dict[str, str], mined: DataFrame) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``fixed`` maps rules to verdicts and comes first; other URLs are blocked if a
    mined rule matches. Columns of those names are replaced. URLs without a host
    have no tokens and are allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    given = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rows = urls.select(F.struct(*given).alias("row"), host.alias("host"), path.alias("path"),
                       F.array_join(url_tokens(F.col("url")), " ").alias("tokens"))
    rows = rows.withColumn("rule", _fixed(fixed, F.col("host"), F.col("path")))
    # Many URLs share their tokens, so each set is judged once.
    sets = rows.where("rule is null").select("tokens").distinct().withColumnRenamed("tokens", "set")
    blocked = _matches(sets.select("set", F.split("set", " ").alias("tokens")), mined).select(F.col("set").alias("tokens")).distinct()
    blocked = broadcast_if_small(Workspace(urls.sparkSession, "url-sets").keep(blocked.withColumn("bad", F.lit(True)), "blocked"))
    verdict = reduce(lambda rest, rule: F.when(F.col("rule") == rule, fixed[rule]).otherwise(rest), fixed,
                     F.when(F.col("bad"), "block").otherwise("allow"))
    return rows.join(blocked, "tokens", "left").select("row.*", "host", "path", "rule", verdict.alias("verdict"))
