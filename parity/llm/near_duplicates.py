"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Texts that agree in a band of MinHash values become candidates.  Odd sketches
estimate their similarity from a few machine words; the likely pairs are then
compared on their whole shingle sets.  Links form groups of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from parity.functions.joins import small_side
from parity.llm.components import connected_components
from parity.llm.shingles import SAMPLES, SKETCH_BITS, band_keys, minhash, odd_sketch, set_key, shingle_hashes
from parity.llm.storage import stored

WORDS = 5
SIMILARITY = 0.8
# How far below the wanted similarity an estimate may lie and still be confirmed
# exactly: so far that estimates lose fewer pairs than the bands do.
MARGIN = 0.18
# Most members of a bucket, and shingles of all of them, that are held in one place; larger
# buckets are cut into blocks.
BLOCK = 1000
BLOCK_SHINGLES = 4_000_000
# Representatives that each member of a large bucket is compared with first.
FIRST_TRIES = 3

SIGNATURE_TYPE = "n_shingles long, node long, bands array<long>, sketch array<long>"


def signatures(size: int):
    """Column function ``text -> n_shingles, node, bands, sketch``.

    ``node`` names the shingle set, so exact copies share it.  Texts without
    words have no node.
    """
    def sign(text: str | None) -> tuple:
        shingles = shingle_hashes(text, size)
        if not len(shingles):
            return 0, None, None, None
        least = minhash(shingles)
        return len(shingles), set_key(shingles), band_keys(least), odd_sketch(least)

    @pandas_udf(SIGNATURE_TYPE)
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            done = pd.DataFrame([sign(t) for t in texts], columns=["n_shingles", "node", "bands", "sketch"], dtype=object)
            yield done.astype({"n_shingles": "int64", "node": "Int64"})

    return compute


def _members(nodes: DataFrame, *more: str) -> DataFrame:
    return nodes.select("node", "n_shingles", *more, F.posexplode("bands").alias("place", "band"))


def _blocks(counted: Column) -> Column:
    """Blocks that the ``counted`` members of a bucket fill."""
    shingles = F.sum(F.when(counted, F.col("n_shingles")).otherwise(0))
    return F.ceil(F.greatest(F.count_if(counted) / BLOCK, shingles / BLOCK_SHINGLES))


def _first_of_equal_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` but those of buckets whose members all share an earlier band too.

    A pair counts only in the first band that both share, so the later buckets add nothing.
    """
    # Members are distinct, so equal counts and 128 equal bits of their hashes mean equal members.
    sets = members.groupBy("band", "place").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("one"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("two"))
    return members.join(sets.groupBy("n", "one", "two").agg(F.min_by("band", "place").alias("band")).select("band"), "band")


def _buckets(nodes: DataFrame, known: DataFrame | None) -> DataFrame:
    """``node, band, low, high, own``: members of shared bands, with the blocks that meet there.

    ``known`` holds components found so far.  Members of a bucket's largest component have
    blocks of their own, which meet those of all other members but not each other.
    """
    members = _members(nodes).withColumn("joined", F.lit(False))
    if known is not None:
        named = _members(nodes.join(known, "node", "left"), "component")
        largest = (named.where("component is not null").groupBy("band", "component").count()
                   .groupBy("band").agg(F.max_by("component", "count").alias("largest")))
        members = named.join(largest, "band", "left").withColumn("joined", F.coalesce(F.col("component") == F.col("largest"), F.lit(False)))
    joined = F.col("joined")
    shared = (members.groupBy("band").agg(F.count("*").alias("n"), _blocks(~joined).alias("others"), _blocks(joined).alias("alike"))
              .where("n > 1 and others > 0").drop("n"))
    block = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(blocks, F.lit(1)))
    own = F.when(joined, F.col("others") + block("alike")).otherwise(block("others"))
    met = F.when(joined, F.col("others")).otherwise(F.col("others") + F.col("alike"))
    return (_first_of_equal_buckets(stored(members.join(shared, "band").select("node", "place", "band", "joined", "others", "alike"), "shared-bands"))
            .select("node", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
            .select("node", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own"))


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of each ``(band, low, high)``, from batches sorted by them."""
    held: pd.DataFrame | None = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = rows[["band", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else np.zeros(0, dtype=int)
        for start, end in zip(starts[:-1], starts[1:]):
            yield rows.iloc[start:end]
        held = rows.iloc[starts[-1]:] if len(starts) else rows
    if held is not None and len(held):
        yield held


def _likely_pairs(rows: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one group whose estimate reaches ``least``, likeliest first.

    A pair counts only in the first band that both share, and only where its two
    blocks meet, so it is looked at once.
    """
    sketches = np.array(rows["sketch"].tolist(), dtype=np.int64).view(np.uint64)
    bands = np.array(rows["bands"].tolist(), dtype=np.int64)
    sizes, own = rows["n_shingles"].to_numpy(), rows["own"].to_numpy()
    band, low, high = rows.iloc[0][["band", "low", "high"]]
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    # Samples that differ flip two bits each; invert how many of them an XOR shows.
    differing = lambda similarity: SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SAMPLES * (1 - similarity))) / 2
    found = []
    for start in range(0, len(left), 64):
        part = left[start:start + 64]
        apart = np.bitwise_count(sketches[part][:, None] ^ sketches[right][None]).sum(axis=2, dtype=np.int64)
        a, b = np.nonzero(apart <= differing(least))
        i, j, distance = part[a], right[b], apart[a, b]
        keep = (i < j) if low == high else np.ones(len(i), dtype=bool)
        keep &= np.minimum(sizes[i], sizes[j]) >= (least + MARGIN - 1e-9) * np.maximum(sizes[i], sizes[j])
        i, j, distance = i[keep], j[keep], distance[keep]
        same = bands[i] == bands[j]
        first = bands[i, same.argmax(axis=1)] == band
        found.append(np.array([distance[first], i[first], j[first]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=int)
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    return pairs[1], pairs[2]


def _in_groups(rows: DataFrame, work, schema: str) -> DataFrame:
    keys = ["band", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(work, schema)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _shingle_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node, shingles``: the whole sets of the nodes in ``wanted``, from their texts."""
    # Rows that repeat a doc_id may hold other texts, whose sets are left out here: as a filter on the
    # function's result, Spark would move that below the join and compute the set of every document.
    @pandas_udf("binary")
    def whole_set(texts: pd.Series, names: pd.Series) -> pd.Series:
        sets = (shingle_hashes(t, size) for t in texts)
        return pd.Series([s.tobytes() if set_key(s) == name else None for s, name in zip(sets, names)], dtype=object)

    named = nodes.join(wanted.select("node").distinct(), "node").select("doc_id", "node")
    sets = docs.join(small_side(named), "doc_id").select("node", whole_set("text", "node").alias("shingles"))
    return stored(sets.groupBy("node").agg(F.first("shingles", ignorenulls=True).alias("shingles")), "shingle-sets")


def _links_to_representatives(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame | None:
    """``a, b``: members of large buckets that are similar to a representative; None without large buckets.

    Each bucket is represented by its least member, which is sent to every block.  A task
    holds one representative's set and lets the members pass by.
    """
    large = stored(_members(nodes).groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("first"), _blocks(F.lit(True)).alias("blocks"))
                   .where("n > 1 and blocks > 1"), "large-buckets")
    if large.isEmpty():
        return None
    tries = F.slice(F.sort_array(F.collect_set(F.struct("n", "first", "blocks")), asc=False), 1, FIRST_TRIES)
    asked = _members(nodes).join(large, "band").groupBy("node").agg(tries.alias("tries")).select("node", F.explode("tries").alias("t"))
    members = asked.where("node <> t.first").select("node", "t.first", F.pmod(F.xxhash64("node"), "t.blocks").alias("block"), F.lit(True).alias("member"))
    members = stored(members.distinct(), "first-tries")
    firsts = members.select(F.col("first").alias("node"), "first", "block", F.lit(False).alias("member")).distinct()
    rows = members.unionByName(firsts)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            links = []
            for node, first, member, shingles in zip(batch["node"], batch["first"], batch["member"], batch["shingles"]):
                own = np.frombuffer(shingles, dtype=np.uint64)
                if not member:
                    held = own
                elif _similar(held, own, percent):
                    links.append((first, node))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    ready = rows.join(_shingle_sets(rows, nodes, docs, size), "node").select("node", "first", "block", "member", "shingles")
    return stored(ready.repartition("first", "block").sortWithinPartitions("first", "block", "member").mapInPandas(compare, "a long, b long"), "first-links")


def similar_sets(nodes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """``a, b``: links that connect all nodes whose shingle sets are similar enough.

    A link is left out only where other confirmed links already join its ends.  So in a large
    bucket, members that are similar to its representative aren't compared with each other.
    """
    least = similarity - MARGIN
    percent = round(similarity * 100)

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches):
            i, j = _likely_pairs(rows, least)
            if len(i):
                yield rows.iloc[np.union1d(i, j)][["node", "band", "low", "high", "own"]]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches):
            names, sets = rows["node"].to_numpy(), [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
            group, links = np.arange(len(rows)), []
            for i, j in zip(*_likely_pairs(rows, least)):
                if group[i] != group[j] and _similar(sets[i], sets[j], percent):
                    links.append((names[i], names[j]))
                    group[group == group[j]] = group[i]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    traits = nodes.select("node", "n_shingles", "bands", "sketch")
    first_links = _links_to_representatives(nodes, docs, size, percent)
    known = None if first_links is None else stored(connected_components(first_links), "known")
    likely = stored(_in_groups(_buckets(nodes, known).join(traits, "node"), screen, "node long, band long, low long, high long, own long"), "likely")
    links = _in_groups(likely.join(traits, "node").join(_shingle_sets(likely, nodes, docs, size), "node"), confirm, "a long, b long")
    return links if first_links is None else links.unionByName(first_links)


def near_duplicate_groups(docs: DataFrame, size: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of ``similarity`` or more; ``component_id`` is the least doc_id that
    links reach, and ``kept`` marks that document.  Texts without words, null ones
    included, are linked with nothing.  Rows that repeat a doc_id are kept or
    dropped together.  A row without a doc_id takes no part: its component is
    null, and it is kept.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.select("doc_id", signatures(size)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    named = signed.where("node is not null and doc_id is not null")
    first = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(named.join(first, ["node", "doc_id"]).dropDuplicates(["node"]), "nodes")
    found = connected_components(similar_sets(nodes, docs, size, similarity))
    grouped = signed.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
