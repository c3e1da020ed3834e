"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles; two documents are linked when the
Jaccard similarity of their sets reaches a threshold, and linked documents form
groups. The steps:

1. Every set is hashed by one function; its ``KEPT`` smallest hashes are its
   sketch. Documents with equal sets fold into one class at once.
2. An inverted list per retained hash names the classes that hold it. A class
   is listed only under its rarest retained hashes, so few that text which many
   documents quote leads to no list, and so many that similar documents still
   meet: missing takes an overlap ``DEVIATIONS`` standard deviations too small.
3. Classes in a list are candidates. A short list gives all its pairs. A long
   list, such as a large group of near copies, is compared with its most typical
   member first; only members that it leaves unconnected are compared further,
   so no list grows as the square of a group of copies.
4. The sketch of the union estimates the similarity of a candidate pair; pairs
   near the threshold or above are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytetally.llm.components import components
from bytetally.llm.pieces import in_groups
from bytetally.llm.staging import Workspace, in_small_batches
from bytetally.llm.words import shingle_set
from bytetally.llm.worker_tables import release

KEPT = 64           # hashes in a sketch
DEVIATIONS = 4      # of the overlap of two sketches, between expected and required
SHORT_LIST = 32     # a list of up to so many classes gives all its pairs
PIVOT_ROUNDS = 2    # comparisons of long lists with a typical member each
BLOCK = 1 << 17     # expected shingles in a block of sets that are compared at once,
PER_SET = 256       # where every set counts as so many more
SLACK = 0.25        # the estimate may fall so far below the similarity of a pair


def _key(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _profiles(docs: DataFrame, width: int, full: bool) -> DataFrame:
    """Set key, set size and sketch (or the full set) of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            done = 0
            for texts in in_groups(text.as_py() or b"" for text in batch.column(1)):
                sets = [shingle_set(text, width) for text in texts]
                hashes = sets if full else [s[:KEPT] for s in sets]
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(done, len(texts)),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_key": pa.array(map(_key, sets), pa.binary()),
                    "hashes": pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, hashes)], dtype=np.int32), np.concatenate(hashes).view(np.int64)),
                })
                done += len(texts)

    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(read, "doc_id long, n_shingles long, set_key binary, hashes array<long>")


def _estimate(left: Column, right: Column) -> Column:
    """Share of the union's smallest hashes that both sketches hold."""
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, KEPT)
    return F.size(F.array_intersect(union, F.array_intersect(left, right))) / F.size(union)


def _postings(classes: DataFrame, threshold: float, work: Workspace) -> DataFrame:
    """``(value, node, n_shingles, typical)``: each class under its rarest hashes.

    ``typical`` counts how often the hashes of the class occur elsewhere.
    """
    held = classes.select("node", "n_shingles", F.size("hashes").alias("size"),
                          F.explode("hashes").alias("value"))
    shared = held.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    mine = (held.join(shared, "value").groupBy("node", "n_shingles", "size")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("values")))
    unshared = F.col("size") - F.size("values")  # the rarest of all
    drawn = F.lit(1.0) - threshold * F.col("size") / F.col("n_shingles")  # a small set is known in full
    required = threshold * F.col("size") - DEVIATIONS * F.sqrt(F.col("size") * threshold * (1 - threshold) * drawn)
    listed = F.col("size") - F.greatest(F.lit(1), F.floor(required)) + 1 - unshared
    typical = F.aggregate("values", F.lit(0).cast("long"), lambda total, x: total + x["holders"])
    return work.keep(
        mine.where(listed > 0)
        .select("node", "n_shingles", typical.alias("typical"),
                F.explode(F.slice("values", F.lit(1), listed.cast("int"))).alias("entry"))
        .select("entry.value", "node", "n_shingles", "typical"), "postings")


def _all_pairs(lists: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs of classes in a list whose sizes allow the similarity."""
    left = lists.select("value", F.col("node").alias("low"), F.col("n_shingles").alias("n"))
    right = lists.select("value", F.col("node").alias("high"), F.col("n_shingles").alias("m"))
    fits = (F.col("n") >= threshold * F.col("m")) & (F.col("m") >= threshold * F.col("n"))
    return left.join(right, "value").where((F.col("low") < F.col("high")) & fits).select("high", "low").distinct()


def _similarities(pairs: DataFrame, classes: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``(high, low, both, either)`` on full sets, for all pairs whose similarity may be ``least``."""
    side = lambda rows, name: rows.select(F.col("node").alias(name), F.col("hashes").alias(f"{name}_set"))
    near = (pairs.join(side(classes, "high"), "high").join(side(classes, "low"), "low")
            .where(_estimate(F.col("high_set"), F.col("low_set")) >= least - SLACK).select("high", "low"))

    both = F.size(F.array_intersect("high_set", "low_set")).cast("long")
    return (near.join(side(sets, "high"), "high").join(side(sets, "low"), "low")
            .select("high", "low", both.alias("both"), (F.size("high_set") + F.size("low_set")).alias("sizes"))
            .select("high", "low", "both", (F.col("sizes") - F.col("both")).alias("either")))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id in its group) and ``kept`` (true for that document). Texts that are
    null or hold no word have an empty set and stay alone. Repeated ids are
    judged row by row; rows with a null id take part, but name no group: alone,
    their component_id is null and they are kept.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    threshold = percent / 100
    profiles = work.keep(_profiles(docs, width, full=False), "profiles")
    classes = work.keep(
        profiles.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
             F.first("hashes").alias("hashes"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    postings = _postings(classes, threshold, work)
    listed = postings.groupBy("value").agg(F.count("*").alias("length"))
    short = postings.join(listed.where(f"length between 2 and {SHORT_LIST}"), "value")
    long = work.keep(postings.join(listed.where(f"length > {SHORT_LIST}"), "value").drop("length"), "long-lists")
    pairs = work.keep(_all_pairs(short, threshold), "pairs")

    in_question = pairs.select("high").union(pairs.select("low")).union(long.select("node")).distinct()
    wanted = classes.join(in_question.withColumnRenamed("high", "node"), "node", "left_semi")
    texts = docs.select("doc_id", "text").alias("d").join(
        wanted.select("first_id").distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = work.keep(
        _profiles(texts, width, full=True).join(wanted.select("set_key", "node"), "set_key")
        .select("node", "hashes").dropDuplicates(["node"]), "sets")

    alike = F.expr(f"100 * both >= {percent} * either")
    links = work.keep(_similarities(pairs, classes, sets, threshold).where(alike).select("high", "low"), "links")
    links = _links_of_long_lists(long, links, classes, sets, percent, work)
    return _grouped(profiles, classes, components(links, work))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each group of near duplicates, and all that are in no group.

    Rows that share an id, null included, are kept or dropped together; of equal
    rows among them one stays.
    """
    work = Workspace(docs.sparkSession, "kept-documents")
    found = near_duplicates(docs, percent, width).groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    marked = work.keep(found.where("not kept or rows > 1"), "marked")
    same = lambda rows: docs["doc_id"].eqNullSafe(rows["doc_id"])
    repeated = marked.where("kept")
    alone = docs.join(marked, same(marked), "left_anti")
    if repeated.isEmpty():
        return alone
    return alone.unionByName(docs.join(repeated, same(repeated), "left_semi").distinct())


def _links_of_long_lists(lists: DataFrame, links: DataFrame, classes: DataFrame, sets: DataFrame,
                         percent: int, work: Workspace) -> DataFrame:
    """Links that connect what ``links`` and those within lists too long for all pairs connect.

    Each round compares a list with its most typical member p, and linked members
    leave it. By the triangle inequality of the Jaccard distance, a member whose
    distance from p is over twice the allowed one links to none of those that
    left. Members in between may, so in the end they are compared with their whole
    list, and members that never left with each other. Pairs that are connected by
    then need no comparison, which spares nearly all in a group of near copies.
    """
    threshold = percent / 100
    alike = F.expr(f"100 * both >= {percent} * either")
    between = 2 * threshold - 1
    rest, unsettled = lists, []
    for _ in range(PIVOT_ROUNDS):
        if rest.isEmpty():
            break
        pivots = rest.groupBy("value").agg(F.max(F.struct("typical", "node")).getField("node").alias("pivot"))
        met = rest.join(pivots, "value").where("node != pivot")
        ends = [F.greatest("node", "pivot").alias("high"), F.least("node", "pivot").alias("low")]
        found = work.keep(_similarities(met.select(*ends).distinct(), classes, sets, between)
                          .select("high", "low", alike.alias("linked"),
                                  (F.col("both") >= between * F.col("either")).alias("close")), "pivots")
        links = links.unionByName(found.where("linked").select("high", "low"))
        met = work.keep(met.select("*", *ends).join(found, ["high", "low"], "left")
                        .fillna(False, ["linked", "close"]), "met")
        unsettled.append(met.where("close and not linked").select("value", "node"))
        rest = met.where("not linked").select(*lists.columns)
    if not unsettled:
        return links
    roots = components(links, work)
    members = work.keep(_in_blocks(lists, roots), "members")
    some = members.join(reduce(DataFrame.unionByName, unsettled).distinct(), ["value", "node"], "left_semi")
    never = members.join(rest.select("value", "node"), ["value", "node"], "left_semi")
    facing = (_facing(some.where("apart"), members)
              .unionByName(_facing(some.where("not apart"), members.where("apart")))
              .unionByName(_facing(never, never)).distinct())
    found = work.keep(_links_between_blocks(facing, sets, percent), "block-links")
    return roots.select(F.col("node").alias("high"), F.col("root").alias("low")).unionByName(found)


def _in_blocks(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """``(value, node, root, apart, block)`` for the members of lists that links leave in parts.

    ``apart`` tells members outside the largest part of their list. A block holds
    classes that share their longest list, so similar ones meet in few blocks.
    """
    placed = lists.join(roots, "node", "left").select(
        "value", "node", "n_shingles", F.coalesce("root", "node").alias("root"))
    parts = placed.groupBy("value", "root").agg(F.count("*").alias("size"))
    split = (parts.groupBy("value").agg(F.max(F.struct("size", "root")).getField("root").alias("main"),
                                        F.sum("size").alias("length"), F.count("*").alias("parts"))
             .where("parts > 1").drop("parts"))
    placed = placed.join(split, "value")
    homes = placed.groupBy("node", "n_shingles").agg(
        F.max(F.struct("length", "value")).getField("value").alias("home"))
    blocks = homes.groupBy("home").agg(F.ceil(F.sum(F.col("n_shingles") + PER_SET) / BLOCK).alias("blocks"))
    dealt = homes.join(blocks, "home").select(
        "node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks")).alias("block"))
    return placed.join(dealt, "node").select("value", "node", "root", (F.col("root") != F.col("main")).alias("apart"), "block")


def _facing(some: DataFrame, others: DataFrame) -> DataFrame:
    """``(node, root, block, other)``: the blocks that each class meets in its lists, both ways."""
    blocks = lambda rows: rows.select("value", F.col("block").alias("other")).distinct()
    return (some.join(blocks(others), "value").unionByName(others.join(blocks(some), "value"))
            .select("node", "root", "block", "other").distinct())


def _overlaps(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    flat = [np.concatenate(side.to_numpy()) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), side.map(len)) for side in (left, right)]
    shared = np.intersect1d(*flat)
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, len(shared), 4096):
        some = shared[start:start + 4096]
        held = []
        for values, owner, side in zip(flat, owners, (left, right)):
            place = np.minimum(np.searchsorted(some, values), len(some) - 1)
            hit = some[place] == values
            matrix = np.zeros((len(side), len(some)), dtype=np.float32)
            matrix[owner[hit], place[hit]] = 1
            held.append(matrix)
        total += (held[0] @ held[1].T).astype(np.int64)
    return total


def _to_lowest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Links from each node to the lowest one that ``linked`` connects it with."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    linked, left, right = linked[rows][:, columns], left[rows], right[columns]
    low_left, low_right, before = left, right, None
    while before is None or (low_left != before).any():
        before, none = low_left, np.iinfo(np.int64).max
        low_right = np.minimum(low_right, np.where(linked, low_left[:, None], none).min(axis=0, initial=none))
        low_left = np.minimum(low_left, np.where(linked, low_right, none).min(axis=1, initial=none))
    found = pd.DataFrame({"high": np.concatenate([left, right]), "low": np.concatenate([low_left, low_right])})
    return found[found["high"] > found["low"]].drop_duplicates()


def _links_between_blocks(facing: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(high, low)`` links that connect what is alike in blocks that face each other."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows["block"] == rows[end].iloc[0]] for end in ("first", "second"))
        if left.empty or right.empty:
            return pd.DataFrame({"high": [], "low": []}, dtype="int64")
        both = _overlaps(left["hashes"], right["hashes"])
        either = np.add.outer(left["hashes"].map(len).to_numpy(), right["hashes"].map(len).to_numpy()) - both
        new = np.not_equal.outer(left["root"].to_numpy(), right["root"].to_numpy())
        return _to_lowest(new & (100 * both >= percent * either), left["node"].to_numpy(), right["node"].to_numpy())

    return (facing.join(sets, "node")
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .groupBy("first", "second").applyInPandas(compare, "high long, low long"))


def _grouped(profiles: DataFrame, classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Every document with the smallest id of its component."""
    placed = (classes.select("set_key", "first_id", "node").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    first = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(first, "root").select("set_key", "component_id")
    return (profiles.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
