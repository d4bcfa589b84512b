"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Each shingle visits the signature's slots in an order of its own and leaves (visit number, random
fraction) where that is lower than what it finds. Because one shingle's visits are spread over
different slots, signatures estimate the similarity with less variance than independent minima, and
visits can stop as soon as no slot can be lowered any more.

Documents that agree in all slots of a band are gathered around one of them, and those unlike it
around others. These loose clusters hold every likely pair; their texts are then compared exactly, in
blocks of bounded size, and the confirmed links are merged into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cabflow.llm.components import connected_components
from cabflow.llm.membership import likely_members, without_members
from cabflow.llm.shingles import STEP, WordHashes, mixed, shingle_hashes, word_hashes
from cabflow.llm.staging import staged

SLOTS = 151  # a prime, so that every start and stride visits all slots
BANDS, ROWS = 30, 5
FRACTION = np.uint64(8)  # bits of a value that hold the visit number


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as a near duplicate: equal runs of `words` words, `percent` of all runs or more.

    Pairs whose signatures agree in fewer than `loose` of the slots are never linked directly. At 80
    percent, a pair is missed by all bands with probability 7e-6. `block` documents are compared at once.
    """

    words: int = 5
    percent: int = 80
    loose: float = 0.3
    block: int = 4096


def signature(shingles: np.ndarray) -> np.ndarray:
    """SuperMinHash of a non-empty set of hashes."""
    start, stride = shingles % np.uint64(SLOTS), np.uint64(1) + (shingles >> np.uint64(32)) % np.uint64(SLOTS - 1)
    slots = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    visit, at_once = 0, 900 // len(shingles) + 1
    while visit < SLOTS:
        visits = np.arange(visit, min(SLOTS, visit + at_once), dtype=np.uint64)[:, None]
        values = (visits << np.uint64(64) - FRACTION) | (mixed(shingles + (visits + np.uint64(1)) * STEP) >> FRACTION)
        np.minimum.at(slots, ((start + stride * visits) % np.uint64(SLOTS)).ravel(), values.ravel())
        visit += len(visits)
        if int(slots.max()) >> int(64 - FRACTION) < visit:
            break  # later visits leave higher values everywhere
    return slots


def band_keys(slots: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in slots[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mixed(keys * STEP + column)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                own = np.unique(shingle_hashes(word_hashes(text, known), rule.words))
                if len(own):
                    slots = signature(own)
                    rows.append((key, len(own), xxh3_128_digest(own.tobytes()), band_keys(slots), slots.astype(np.uint8).tobytes()))
                else:
                    rows.append((key, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "content", "bands", "slots"])

    return docs.mapInPandas(sketch, "id long, n_shingles long, content binary, bands array<long>, slots binary")


def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of signature slots whose lowest byte is equal."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SLOTS) for x in (left, right))
    return pd.Series((a == b).mean(axis=1))


def _close(rule: NearDuplicates) -> float:
    """The share of slots in which near duplicates agree at least, five standard deviations below the expected one."""
    share = rule.percent / 100
    return share - 5 * np.sqrt(share * (1 - share) / SLOTS)


def band_links(ids: np.ndarray, slots: np.ndarray, clusters: np.ndarray, rule: NearDuplicates) -> list[tuple[int, int]]:
    """Loose links (a, b) that leave no two near duplicates of a band in different clusters.

    One member after the other leads and is compared with the members of other clusters, until all that
    still wait are in one. Whoever agrees with a leader so well that all its near duplicates must agree
    loosely with the same leader, and so are linked, stops waiting. Each link joins two clusters, so there
    are fewer links than members.
    """
    links, clusters = [], clusters.copy()
    while len(ids) and (clusters != clusters[0]).any():
        others = np.flatnonzero(clusters != clusters[0])
        agreement = (slots[others] == slots[0]).mean(axis=1)
        alike = others[agreement >= rule.loose]
        joined, places = np.unique(clusters[alike], return_index=True)
        links += [(int(ids[i]), int(ids[0])) for i in alike[places]]
        clusters[np.isin(clusters, joined)] = clusters[0]
        waiting = np.ones(len(ids), bool)
        waiting[0] = False
        waiting[others[agreement >= rule.loose + 1 - _close(rule)]] = False
        ids, slots, clusters = ids[waiting], slots[waiting], clusters[waiting]
    return links


def _loose_clusters(sketches: DataFrame, rule: NearDuplicates) -> DataFrame:
    """(node, component) that brings all likely pairs into common clusters.

    The smallest member leads each band first, which settles most members of large groups. From then on
    only bands whose waiting members lie in several clusters matter. While such a band is larger than a
    block, a random member leads next. The rest of each band is then settled in one task, or for bands
    that stay larger, in one task for each two of their parts.
    """
    slots = staged(sketches.select("id", "slots").dropDuplicates(["id"]), "near-slots")
    alike = F.pandas_udf(_agreement, "double")
    bands = sketches.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    shared = staged(shared.select("band", "leader"), "near-shared")
    led = likely_members(bands, "band", shared.select("band")).join(shared, "band").select(
        "band", "id", F.col("id").alias("cluster"), "leader", F.col("leader").alias("led_by"))
    clusters, before, turn = None, None, 0
    while True:
        led = staged(led, "near-led")
        compared = staged(
            led.where("cluster <> led_by").select("id", "cluster", "leader").distinct().join(slots, "id")
            .join(slots.select(F.col("id").alias("leader"), F.col("slots").alias("leader_slots")), "leader")
            .select("id", "cluster", "leader", alike("slots", "leader_slots").alias("agreement")), "near-leaders")
        links = compared.where(F.col("agreement") >= rule.loose).groupBy("cluster", "leader").agg(F.min("id").alias("a")).select("a", F.col("leader").alias("b"))
        clusters = staged(connected_components(links if clusters is None else links.unionAll(clusters.toDF("a", "b"))), "near-clusters")

        settled = compared.where(F.col("agreement") >= rule.loose + 1 - float(_close(rule))).select("id", "leader")
        still = led.where("id <> leader").join(settled, ["id", "leader"], "left_anti").select("id", "band").distinct()
        waiting = staged(still.join(clusters.withColumnRenamed("node", "id"), "id", "left").select(
            "id", "band", F.coalesce("component", "id").alias("cluster")), "near-waiting")
        sizes = staged(waiting.groupBy("band").agg(F.count("*").alias("count"), F.min("cluster").alias("low"), F.max("cluster").alias("high"))
                       .where("low <> high").select("band", "count"), "near-bands")
        n, largest = sizes.agg(F.sum("count"), F.max("count")).first()
        if not n:
            return clusters
        waiting = waiting.join(sizes.select("band"), "band", "left_semi")
        if largest <= rule.block or before and n > 0.9 * before:
            break
        before, turn = n, turn + 1
        rank = F.xxhash64("id", F.lit(turn))
        leaders = waiting.groupBy("band").agg(F.min_by("id", rank).alias("leader"), F.min_by("cluster", rank).alias("led_by"))
        led = waiting.join(staged(leaders, "near-shared"), "band").select("band", "id", "cluster", "leader", "led_by")

    parts = F.ceil(F.col("count") / rule.block).cast("int")
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    meetings = (
        waiting.join(sizes.select("band", parts.alias("parts")), "band").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("parts = 1 OR own <> other")
        .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "cluster").join(slots, "id"))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["band", "low", "high"]].to_numpy()
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last = edges[-1] if len(edges) else 0
            rest = rows.iloc[last:]
            yield linked(rows.iloc[:last], edges)
        if rest is not None:
            yield linked(rest, np.array([len(rest)]))

    def linked(rows: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
        ids, values = rows["id"].to_numpy(), np.frombuffer(b"".join(rows["slots"]), np.uint8).reshape(-1, SLOTS)
        groups = rows["cluster"].to_numpy()
        found = {link for a, b in zip([0, *ends[:-1]], ends) for link in band_links(ids[a:b], values[a:b], groups[a:b], rule)}
        return pd.DataFrame(list(found), columns=["a", "b"], dtype=np.int64)

    keys = ["band", "low", "high"]
    links = meetings.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(settle, "a long, b long").distinct()
    return connected_components(links.unionAll(clusters.toDF("a", "b")))


def compare_exactly(ids: np.ndarray, texts: list[bytes], rule: NearDuplicates) -> np.ndarray:
    """For each document, the smallest id it is linked to, directly or through others of the block.

    Pairs already linked through others are skipped, as are pairs whose signatures differ by more
    than five standard deviations from what the similarity asks for.
    """
    known = WordHashes()
    sets = [np.unique(shingle_hashes(word_hashes(t, known), rule.words)) for t in texts]
    slots = np.array([signature(s).astype(np.uint8) for s in sets])
    vocabulary, places = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    sizes = np.diff(ends, prepend=0)
    close = SLOTS * _close(rule)
    group = ids.copy()
    holds = np.zeros(len(vocabulary), bool)
    for i in range(len(ids)):
        open_pairs = (group != group[i]) & (np.minimum(sizes, sizes[i]) * 100 >= rule.percent * np.maximum(sizes, sizes[i]))
        if not open_pairs.any():
            continue
        near = np.flatnonzero(open_pairs)
        near = near[(slots[near] == slots[i]).sum(axis=1) >= close]
        if not len(near):
            continue
        own = places[ends[i] - sizes[i] : ends[i]]
        holds[own] = True
        common = np.array([np.count_nonzero(holds[places[ends[j] - sizes[j] : ends[j]]]) for j in near])
        holds[own] = False
        linked = near[100 * common >= rule.percent * (sizes[near] + sizes[i] - common)]
        joined = np.isin(group, np.append(group[linked], group[i]))
        group[joined] = group[joined].min()
    return group


def _links(rows: DataFrame, keys: list[str], rule: NearDuplicates) -> DataFrame:
    """Confirmed links (a, b) among the documents that share the given keys."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id").sort_values("id")
        return pd.DataFrame({"a": block["id"], "b": compare_exactly(block["id"].to_numpy(), list(block["text"]), rule)})

    return rows.groupBy(*keys).applyInPandas(compare, "a long, b long").where("a <> b")


def _confirmed_groups(texts: DataFrame, clusters: DataFrame, rule: NearDuplicates) -> DataFrame:
    """(node, component) by confirmed links inside the loose clusters.

    A cluster larger than a block is dealt into several, and a few of its documents visit every
    block to tie them together. Whatever is then still outside the cluster's main group is compared
    with all of its blocks, so no link is lost.
    """
    sized = clusters.groupBy("component").count().select(
        "component", F.ceil(F.col("count") / rule.block).cast("int").alias("blocks"), F.col("count").alias("members"))
    placed = clusters.join(sized, "component").select(
        F.col("node").alias("id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"),
        (F.pmod(F.xxhash64("node", F.lit(1)), "members") < 16).alias("visits"))
    members = staged(likely_members(texts, "id", clusters.select("node")).join(placed, "id"), "near-members")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = members.withColumn("block", F.explode(F.when(F.col("visits"), everywhere).otherwise(F.array("block"))))
    links = staged(_links(rows, ["component", "block"], rule), "near-links")
    groups = connected_components(links)

    split = members.where("blocks > 1")
    if split.isEmpty():
        return groups
    grouped = split.join(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id", "left").withColumn(
        "group", F.coalesce("group", "id"))
    main = grouped.groupBy("component", "group").count().groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    outside = grouped.join(main, "component").where(F.col("group") != F.col("main")).select(*members.columns)
    chunks = outside.select("component", "block").distinct().withColumnRenamed("block", "chunk")
    meetings = outside.withColumn("chunk", F.col("block")).withColumn("block", F.explode(everywhere)).unionByName(
        split.join(chunks, "component").select(*members.columns, "chunk"))
    return connected_components(links.unionAll(_links(meetings, ["component", "chunk", "block"], rule)))


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document: key, n_shingles, component_id (smallest key of its group) and kept.

    Documents without words are groups of their own. Texts with equal shingles count as one text in
    the search, however many copies there are. Rows that repeat a key count as one document; rows
    without a key belong to no group and are left out.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).where("id IS NOT NULL")
    sketches = staged(_sketches(rows, rule), "near-sketches")
    firsts = staged(sketches.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("first")), "near-firsts")
    copies = staged(sketches.select("id", "content").join(firsts, "content").where("id <> first").select("id"), "near-copies")
    unique = without_members(sketches.where("content IS NOT NULL"), "id", copies)

    clusters = _loose_clusters(unique, rule)
    groups = _confirmed_groups(rows, clusters, rule)

    found = (
        sketches.select("id", "n_shingles", "content")
        .join(firsts, "content", "left")
        .join(groups.select(F.col("node").alias("first"), "component"), "first", "left")
    )
    component = F.coalesce("component", "first", "id")
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
