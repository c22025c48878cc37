"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document is its set of distinct five-word shingles.  Two small collections of
MinHash functions are computed, and each pair of one function from either gives a
key of its own: 48 minimums give 64 keys, where separate functions would take 384.

Texts with equal sets form one class, and only classes are compared.  Classes
that share a key are first compared with the most central class of that key, the
one that meets most others; this joins a large group of copies with one
comparison each.  What may still be missing are links between different
components.  They are found exactly, among all classes that share any key, by the
prefix rule: two sets as similar as asked must share one of their rarest
shingles, early enough to leave room for the overlap.  No step lists all pairs of
a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.llm.components import connected_components
from bidsift.llm.steps import save_step

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
FUNCTIONS = 8  # functions in each of the two collections
MINIMUMS = 3  # MinHash values in a function
COUNTER_BITS = 18  # counters that rank shingles by how common they are
BLOCK = 4096  # shingles hashed at a time

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 2**63, (2 * FUNCTIONS * MINIMUMS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 2**63, (2 * FUNCTIONS * MINIMUMS, 1), np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)

SKETCHES = "doc_id long, n_shingles long, fingerprint binary, keys array<long>"


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of ``text``.

    Words end at ASCII white space, and A-Z are lower-cased.  A text of fewer words
    is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    rolling = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        rolling = _mix(rolling + hashes[at:at + len(rolling)])
    return np.unique(rolling)


def banding_keys(shingle_set: np.ndarray) -> np.ndarray:
    """One key for each pair of functions from the two collections."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for start in range(0, len(shingle_set), BLOCK):
        block = shingle_set[start:start + BLOCK]
        np.minimum(least, ((block ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    functions = np.zeros(2 * FUNCTIONS, np.uint64)
    for column in least.reshape(2 * FUNCTIONS, MINIMUMS).T:
        functions = _mix(functions + column)
    pairs = _mix(functions[:FUNCTIONS, None] + np.arange(FUNCTIONS, dtype=np.uint64)[:, None]) + functions[None, FUNCTIONS:]
    return _mix(pairs.ravel() + np.arange(FUNCTIONS**2, dtype=np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, keys = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()))
            keys.append(banding_keys(found) if len(found) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "fingerprint", "keys"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - common
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .filter(100 * common >= SIMILARITY_PERCENT * either)
        .select("a", "b")
    )


def _sizes_fit(one: Column, other: Column) -> Column:
    return 100 * F.least(one, other) >= SIMILARITY_PERCENT * F.greatest(one, other)


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Each class with the most central class of every key it shares."""
    meetings = shared.groupBy("id").agg(F.sum("sharers").alias("meetings"))
    ranked = shared.join(meetings, "id")
    centre = ranked.groupBy("key").agg(F.max(F.struct("meetings", -F.col("id"), "n")).alias("centre"))
    centre = centre.select("key", (-F.col("centre.col2")).alias("b"), F.col("centre.n").alias("n_b"))
    pairs = shared.join(centre, "key").filter((F.col("id") != F.col("b")) & _sizes_fit(F.col("n"), F.col("n_b")))
    return pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()


def _rare_first(sets: DataFrame) -> DataFrame:
    """The shingles of each set that a similar set must share one of, rarest first.

    How common a shingle is comes from a fixed number of counters.  The rule holds
    for any order, so counters that several shingles share cost time, not links.
    """
    slot = F.pmod("shingle", F.lit(1 << COUNTER_BITS)).alias("slot")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot).count().toArrow()
    counters = np.zeros(1 << COUNTER_BITS, np.int64)
    counters[counted.column("slot").to_numpy()] = counted.column("count").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counters)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, components, sizes, places, firsts = [], [], [], [], []
            for id_, component, values in zip(
                batch.column("id").to_pylist(), batch.column("component").to_pylist(), batch.column("shingles")
            ):
                found = values.values.to_numpy()
                length = len(found) + SIMILARITY_PERCENT * len(found) // -100 + 1
                first = found[np.lexsort((found, shared.value[found % (1 << COUNTER_BITS)]))[:length]]
                ids.append(np.full(length, id_))
                components.append(np.full(length, component))
                sizes.append(np.full(length, len(found)))
                places.append(np.arange(length))
                firsts.append(first)
            columns = [np.concatenate(part) if part else np.empty(0, np.int64) for part in (firsts, ids, components, sizes, places)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["shingle", "id", "component", "n", "place"])

    return sets.mapInArrow(prefixes, "shingle long, id long, component long, n long, place long")


def _pairs_between_components(sets: DataFrame) -> DataFrame:
    """All pairs of ``sets`` in different components that may be similar enough.

    For each shingle, every class outside the component that is most common there
    is matched with groups of equal size and place first, and then only with the
    members of the groups that leave room for the overlap.
    """
    rare = save_step(_rare_first(sets), "rare-shingles")
    per_component = rare.groupBy("shingle", "component").count()
    largest = per_component.groupBy("shingle").agg(
        F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("components")
    )
    open_rows = rare.join(largest.filter("components > 1"), "shingle")
    groups = open_rows.select("shingle", "component", "n", "place").distinct()
    groups = groups.select("shingle", *[F.col(name).alias(f"{name}_b") for name in ("component", "n", "place")])
    overlap = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b"))
    room = (100 + SIMILARITY_PERCENT) * overlap >= SIMILARITY_PERCENT * (F.col("n") + F.col("n_b"))
    passed = (
        open_rows.filter("component <> largest.component")
        .join(groups, "shingle")
        .filter((F.col("component") != F.col("component_b")) & room & _sizes_fit(F.col("n"), F.col("n_b")))
        .select("shingle", F.col("id").alias("a"), "component_b", "n_b", "place_b")
    )
    members = rare.select(
        "shingle", F.col("id").alias("b"), *[F.col(name).alias(f"{name}_b") for name in ("component", "n", "place")]
    )
    pairs = passed.join(members, ["shingle", "component_b", "n_b", "place_b"])
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of similar texts that each document of ``docs`` (``doc_id``, ``text``) belongs to.

    Documents are linked when their shingle sets overlap by 85 percent or more of
    their union.  Returns one row per distinct ``doc_id``: ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable by links) and ``kept``
    (whether that is the document itself).  Null, empty and blank texts are linked
    with nothing.  Rows that repeat a ``doc_id`` count as one document with the
    larger set and the smaller group; rows with a null ``doc_id`` are left out.
    An empty table gives no rows, and other columns are ignored.
    """
    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = save_step(rows.mapInArrow(_sketch, SKETCHES), "sketches")
    filled = sketches.filter("n_shingles > 0")
    first = F.min(F.struct("doc_id", "n_shingles", "keys")).alias("first")
    classes = filled.groupBy("fingerprint").agg(first).select(
        "fingerprint", F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n"), F.col("first.keys").alias("keys")
    )
    classes = save_step(classes, "text-classes")
    keys = classes.select("id", "n", F.explode("keys").alias("key"))
    sharers = keys.groupBy("key").agg(F.count("*").alias("sharers")).filter("sharers > 1")
    shared = save_step(keys.join(sharers, "key"), "shared-keys")

    compared = shared.select(F.col("id").alias("doc_id")).distinct()
    texts = rows.join(compared, "doc_id", "left_semi")
    sets = save_step(texts.mapInArrow(_shingle_sets, "id long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")

    links = save_step(_confirmed(_central_pairs(shared), sets), "near-links")
    components = connected_components(links)
    labelled = _with_components(shared.select("key", "id"), components)
    unsettled = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    open_ids = labelled.join(unsettled, "key", "left_semi").select("id").distinct()
    open_sets = _with_components(sets.join(open_ids, "id", "left_semi"), components)
    further = _confirmed(_pairs_between_components(open_sets), sets)
    components = connected_components(links.union(further))

    members = _with_components(filled.join(classes.select("fingerprint", "id"), "fingerprint").select("id", "doc_id", "n_shingles"), components)
    every = members.select("doc_id", "n_shingles", "component").union(
        sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component"))
    )
    result = every.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    All columns stay.  Of rows that repeat a ``doc_id`` one is kept, and rows with a
    null ``doc_id`` are kept as they are.
    """
    kept = duplicate_groups(docs).filter("kept").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.filter("doc_id is null"))
