"""Secrets in texts: known forms, and strings that pass tests of randomness.

Keys and tokens are drawn at random, words are not. Every long run of key
characters gets an encoding (hexadecimal, base 32 or base 64) and a battery of
tests against uniform random characters: a chi-squared test of how evenly the
alphabet is used, a runs test on the changes between kinds of characters, and a
test of the correlation between neighbours. Runs of letters alone are ordinary
words and show how random ordinary text of each length looks by chance. A band of
lengths reports the runs that score like 99 % of random strings; where enough
ordinary words show that over ``FALSE_SHARE`` of the reports would be false, it
takes a stricter limit.

Everything is a column expression, so the scan runs inside Spark's JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Assignments to names of secrets; the second group is the value.
ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.01
LEAST_WORDS = 100   # ordinary words from which their scores count
#: For each least length, the score that 99 % of random strings stay below, in any encoding.
LIMITS = {16: 15, 20: 15, 24: 16, 32: 15, 48: 16, 64: 16, 128: 18}
BANDS = tuple(LIMITS)
TOP_SCORE = 200
CHUNK = 128
MASK = "[secret]"


def _running_sum(steps: Column) -> Column:
    """Sums of the first 1, 2, 3, ... elements; in two levels, so long arrays stay cheap."""
    add = lambda total, x: total + x
    zero = F.lit(0).cast("long")
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / CHUNK).cast("int")),
                         lambda c: F.slice(steps, c * CHUNK + 1, CHUNK))
    with_base = F.aggregate(
        chunks, F.struct(zero.alias("base"), F.array().cast("array<struct<base: bigint, part: array<bigint>>>").alias("done")),
        lambda acc, part: F.struct(
            F.aggregate(part, acc["base"], add).alias("base"),
            F.concat(acc["done"], F.array(F.struct(acc["base"].alias("base"), part.alias("part")))).alias("done")))
    sums = F.transform(with_base["done"], lambda c: F.transform(
        c["part"], lambda _, i: F.aggregate(F.slice(c["part"], F.lit(1), i + 1), c["base"], add)))
    return F.flatten(sums)


def _spans(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add ``name``: kind, start, end and found text of each match, in code points."""
    none = F.array().cast("array<string>")
    hit = F.col("text").rlike(pattern)
    rows = rows.withColumn("_hit", hit)
    rows = rows.withColumn("_found", F.when(F.col("_hit"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
    rows = rows.withColumn("_gaps", F.when(F.col("_hit"), F.split("text", pattern, -1)).otherwise(none))
    step = lambda text, i: (F.length(F.get("_gaps", i)) + F.when(i > 0, F.length(F.get("_found", i - 1))).otherwise(0)).cast("long")
    rows = rows.withColumn("_steps", F.transform("_found", step))
    rows = rows.withColumn("_starts", F.when(F.col("_hit"), _running_sum(F.col("_steps"))))
    return rows.withColumn(name, F.transform("_found", lambda text, i: F.struct(
        F.lit(name).alias("kind"), F.get("_starts", i).alias("start"),
        (F.get("_starts", i) + F.length(text)).alias("end"), text.alias("found")))).drop(
            "_hit", "_found", "_gaps", "_steps", "_starts")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def non_randomness(text: Column) -> Column:
    """0 for random characters of the encoding of ``text``, higher the less random they are."""
    n = F.length(text)
    alphabet = (F.when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(text.rlike("^[A-Z2-7]+=*$"), 32).otherwise(64))

    def uniformity(k: Column) -> Column:
        times = lambda c: F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0))
        squares = _sum(F.transform(F.array_distinct(F.split(text, "(?!^)")), times))
        return F.greatest((k / n * squares - n - (k - 1)) / F.sqrt(2.0 * (k - 1)), F.lit(0.0))

    def runs(k: Column) -> Column:
        change = F.when(k == 16, 2 * 10 * 6 / 16 ** 2).when(k == 32, 2 * 26 * 6 / 32 ** 2).otherwise(
            1 - (2 * 26 ** 2 + 10 ** 2 + 2 ** 2) / 64 ** 2)
        changes = F.length(F.regexp_replace(text, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", "-")) - 1
        return (changes - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))

    def serial(around: Column) -> Column:
        pairs = F.zip_with(F.slice(around, F.lit(1), n - 1), F.slice(around, F.lit(2), n - 1), lambda a, b: a * b)
        spread = _sum(F.transform(around, lambda a: a * a))
        return F.when(spread > 0, _sum(pairs) / spread * F.sqrt(n)).otherwise(F.sqrt(n))

    codes = F.transform(F.split(text, "(?!^)"), lambda c: F.ascii(c).cast("double"))
    around = _let(codes, lambda c: _let(_sum(c) / n, lambda mean: F.transform(c, lambda x: x - mean)))
    tests = F.array(_let(alphabet, uniformity), _let(alphabet, runs), _let(around, serial))
    return F.least(_sum(F.transform(tests, lambda z: z * z)), F.lit(float(TOP_SCORE)))


def _band(length: Column) -> Column:
    return reduce(lambda band, least: F.when(length >= least, least).otherwise(band), BANDS, F.lit(0))


def _is_word(text: Column) -> Column:
    return text.rlike("^[A-Za-z]+$")


def _is_key(text: Column) -> Column:
    return text.rlike("[0-9]") & text.rlike("[A-Za-z]")


def random_thresholds(found: DataFrame) -> dict[int, float]:
    """For each band of lengths, the score below which a run counts as random.

    ``found`` has all runs of the corpus. Words up to the length of the band are
    the comparison, as longer words only look less random. The table that reaches
    the driver has a row per band and whole score.
    """
    kind = F.when(_is_word(F.col("found")), "word").when(_is_key(F.col("found")), "key")
    counts = (found.where(kind.isNotNull())
              .groupBy(_band(F.length("found")).alias("band"), F.ceil(non_randomness(F.col("found"))).alias("score"))
              .agg(F.count_if(kind == "word").alias("words"), F.count_if(kind == "key").alias("keys")).toPandas())
    thresholds = {band: float(limit) for band, limit in LIMITS.items()}
    for band, limit in LIMITS.items():
        words = counts[counts["band"] <= band].groupby("score")["words"].sum()
        keys = counts[counts["band"] == band].groupby("score")["keys"].sum()
        if words.sum() < LEAST_WORDS:
            continue
        for score in range(limit, -1, -1):
            chance = words[words.index <= score].sum() / words.sum()
            if chance * keys.sum() <= FALSE_SHARE * keys[keys.index <= score].sum():
                thresholds[band] = float(score)
                break
        else:
            thresholds[band] = -1.0
    return thresholds


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end of every secret in ``text``.

    Positions are code points, ends exclusive, in order of start and then kind.
    Spans of one kind don't overlap; a random run is reported only outside spans
    of the other kinds. Null texts have no spans; a column ``spans`` is replaced,
    all others stay as they are.
    """
    given = [c for c in docs.columns if c != "spans"]
    rows = docs.select("text", F.struct(*[c for c in given if c != "text"]).alias("rest"))
    rows = _spans(_spans(_spans(rows, "assign", ASSIGN), "access", ACCESS), "hex", HEX)
    value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= LEAST_VALUE
    rows = rows.withColumn("known", F.concat(F.filter("assign", value), "access", "hex")).drop("assign", "access", "hex")
    rows = _spans(rows, "random", CANDIDATE)
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    rows = rows.withColumn("random", F.filter("random", apart))

    # explode_outer, as Spark repeats the whole scan in a filter below a plain explode
    thresholds = random_thresholds(rows.select(F.explode_outer("random").alias("run")).select("run.found"))
    limit = lambda s: reduce(lambda rest, band: F.when(_band(F.length(s["found"])) == band, thresholds[band]).otherwise(rest),
                             thresholds, F.lit(-1.0))
    rows = rows.withColumn("random", F.filter(
        "random", lambda s: _is_key(s["found"]) & (F.ceil(non_randomness(s["found"])) <= limit(s))))
    order = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
                               s["end"], s["kind"])
    spans = F.transform(F.sort_array(F.transform(F.concat("known", "random"), order)),
                        lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return rows.withColumn("spans", F.coalesce(spans, F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>"))
                           ).select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in given], "spans")


def mask_secrets(scanned: DataFrame) -> DataFrame:
    """Replace every span of ``scanned`` by ``MASK`` in the text; overlapping spans by one."""
    text, start = F.col("text"), F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(acc: Column, span: Column) -> Column:
        before = F.substring(text, (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int"))
        fresh = span["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["done"], before, F.lit(MASK))).otherwise(acc["done"]).alias("done"))

    masked = F.aggregate("spans", start, step, lambda acc: F.concat(
        acc["done"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))
    return scanned.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(text)).drop("spans")
