"""Near-duplicate documents by HyperMinHash signatures, confirmed on full sets.

A document is the set of its five-word shingles. Its signature splits the
shingle hashes over buckets and keeps, of the least hash in each, the position
of the leading one and a few bits after it. Documents that agree on a band of
buckets are candidates; the share of equal buckets, corrected for chance
agreement, decides which candidates are worth reading in full, and only the
full sets decide what is linked.

Documents with equal sets are one class from the start, so a text copied a
million times is compared once. Each class is compared with the centre of one of
its bands first, then with those of the bands that this leaves apart; classes that
no centre explains are searched against the rest of their band in blocks. Shingles
that no other of these classes holds limit what a class can still be linked to, and
most are settled by that alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from deskmetrics.llm.components import connected_components
from deskmetrics.llm.key_map import map_keys
from deskmetrics.llm.tables import few_rows, stored, texts
from deskmetrics.llm.words import mix, slices, windows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BUCKETS = 128
BAND_ROWS = 4  # a pair at 75 % misses all 32 bands about five times in a million
MANTISSA_BITS = 10
# Five standard errors below 75 %: a candidate under it is not read in full.
WORTH_READING = 0.55
BLOCK = 256
BLOCK_SHINGLES = 1 << 18
_BUCKET_SHIFT = np.uint64(64 - 7)
# For each bucket, the order in which an empty one looks for a filled one.
_BORROW = np.argsort(mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of one to four words is one shingle; one without words has none.
    """
    for part in slices(column, lower=True):
        hashes, _, _, bounds = part.words()
        shingles, _ = windows(hashes, bounds, SHINGLE_WORDS)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                yield windows(hashes[start:end], np.array([0, end - start]), end - start)[0]
            else:
                yield hashes[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed least hash of each bucket, for a sorted non-empty set."""
    bucket = shingles >> _BUCKET_SHIFT
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    least = (shingles[first] & np.uint64((1 << 57) - 1)).astype(np.float64) + 1
    fraction, exponent = np.frexp(least)
    found = np.zeros(BUCKETS, np.uint16)
    steps = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16)
    found[bucket[first].astype(np.int64)] = (exponent.astype(np.uint16) << MANTISSA_BITS) + steps
    empty = found == 0
    if empty.any():
        order = _BORROW[empty]
        found[empty] = found[order[np.arange(len(order)), (~empty)[order].argmax(axis=1)]]
    return found


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (last axis), less what chance would make equal."""
    equal = (a == b).mean(axis=-1)
    chance = 0.72 / (1 << MANTISSA_BITS) * n_a * n_b / np.maximum(1.0, n_a + n_b) ** 2
    return (equal - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        sizes, digests, found = [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            with np.errstate(over="ignore"):
                digests.append(np.array([s.sum(), mix(s).sum(), len(s)], np.uint64).tobytes() if len(s) else None)
            found.append(registers(s).tobytes() if len(s) else None)
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(found, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "registers"])


def _band_keys(rows: np.ndarray) -> np.ndarray:
    return mix(rows + np.arange(rows.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        if not len(ids):
            continue
        rows = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint64)
        rows = rows.reshape(len(ids), -1)  # one band is four registers, that is one 64-bit value
        keys = _band_keys(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids, rows.shape[1]))], ["band", "id"]
        )


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(len(column), width)


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    return pd.Series(
        estimated_similarity(_matrix(a, BUCKETS), _matrix(b, BUCKETS), n_a.to_numpy(float), n_b.to_numpy(float))
    )


def similar_sets(a: bytes, b: bytes) -> bool:
    p, q = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    shared = len(np.intersect1d(p, q, assume_unique=True))
    return 100 * shared >= SIMILAR_PERCENT * (len(p) + len(q) - shared)


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(list(map(similar_sets, a, b)), dtype=bool)


def _search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare two blocks of a band in full; give links between different components.

    A pair that shares several bands is compared in the first of them.
    """

    def side(members) -> tuple[np.ndarray, ...]:
        signed = np.frombuffer(b"".join(m["registers"] for m in members), np.uint16).reshape(-1, BUCKETS)
        return signed, *(np.array([m[k] for m in members], np.int64) for k in ("id", "component", "n_shingles", "reach"))

    for batch in batches:
        found = []
        for band, left, right in zip(batch["band"], batch["few"], batch["block"]):
            (r_a, id_a, own_a, n_a, reach_a), (r_b, id_b, own_b, n_b, reach_b) = side(left), side(right)
            near = estimated_similarity(r_a[:, None], r_b[None], n_a[:, None], n_b[None]) >= WORTH_READING
            near &= (n_a[:, None] <= reach_b[None]) & (n_b[None] <= reach_a[:, None])
            bands_a, bands_b = r_a.view(np.uint64), r_b.view(np.uint64)
            this = int(np.flatnonzero(_band_keys(bands_a[:1])[0].view(np.int64) == band)[0])
            first = (bands_a[:, None] == bands_b[None]).argmax(axis=2) == this
            joined = set()
            for i, k in zip(*np.nonzero(near & first & (own_a[:, None] != own_b[None]))):
                ends = own_a[i], own_b[k]
                if ends not in joined and similar_sets(left[i]["shingles"], right[k]["shingles"]):
                    joined.add(ends)
                    found.append((id_a[i], id_b[k]))
        yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _full_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of at least the documents with the ``doc_id`` of ``ids``.

    Texts stay where they are read: tasks get a bit map of the wanted ids.
    """
    wanted = map_keys(ids, "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            batch = batch.filter(pa.array(wanted.holds(batch.column("slot").to_numpy())))
            found = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["id", "shingles"])

    return stored(texts(docs, wanted.slot(F.col("doc_id").cast("long")).alias("slot")).mapInArrow(sets, "id long, shingles binary"), "shingles")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of ids whose full shingle sets are similar enough."""
    pairs = stored(pairs.select("a", "b"), "pairs")
    if pairs.isEmpty():
        return pairs
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    return stored(pairs.join(left, "a").join(right, "b").filter(_similar("set_a", "set_b")).select("a", "b"), "links")


def _with_registers(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    def side(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("registers").alias(f"r_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b")


def _parts(members: DataFrame, name: str) -> DataFrame:
    """Into how many blocks (``<name>_parts``) the members of each band go: of about BLOCK, or fewer large ones."""
    size = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    return members.groupBy("band").agg(F.ceil(size).alias(f"{name}_parts"))


def _in_blocks(members: DataFrame, parts: DataFrame, signed: DataFrame, name: str) -> DataFrame:
    """The members of each block in one row. Blocks of a band lie in tasks of their own."""
    part = F.pmod(F.xxhash64("id"), f"{name}_parts").alias(f"{name}_part")
    return (
        members.join(parts, "band")
        .select("band", part, "id", "component", "n_shingles", "reach")
        .join(signed, "id")
        .repartition("band", f"{name}_part")
        .groupBy("band", f"{name}_part")
        .agg(F.collect_list(F.struct("id", "component", "n_shingles", "reach", "registers", "shingles")).alias(name))
    )


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        sets = batch.column("shingles").to_pylist()
        ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), [len(s) // 8 for s in sets])
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(sets), np.int64)), pa.array(ids, pa.int64())], ["shingle", "id"])


def _with_reach(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` with the size (``reach``) that a class in ``sets`` may have at most to be linked to each.

    Two classes share no more shingles than either has in common with any other
    class, and the shared part that a link needs grows with both sizes.
    """
    holders = sets.filter("id IS NOT NULL").mapInArrow(_holders, "shingle long, id long").groupBy("shingle")
    alone = holders.agg(F.min("id").alias("id"), F.max("id").alias("last")).filter("id = last").groupBy("id").agg(F.count("*").alias("alone"))
    # Where rows with different texts have the same id, what each holds alone is not known.
    text = F.xxhash64("shingles")
    mixed = sets.groupBy("id").agg(F.min(text).alias("a"), F.max(text).alias("b")).filter("a != b")
    shared = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    reach = F.floor(shared * (100 + SIMILAR_PERCENT) / SIMILAR_PERCENT) - F.col("n_shingles")
    return members.join(alone.join(mixed, "id", "left_anti"), "id", "left").withColumn("reach", reach).drop("alone")


def _within_reach(members: DataFrame, others: DataFrame) -> DataFrame:
    """The members of each band that the sizes and reaches of ``others`` there do not rule out."""
    limits = others.groupBy("band").agg(F.min("n_shingles").alias("least"), F.max("reach").alias("most"))
    return members.join(limits, "band").filter("reach >= least AND n_shingles <= most").drop("least", "most")


def _links(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between classes of equal texts that join the ends of every similar pair."""
    bands = classes.select("id", "registers").mapInArrow(_bands, "band long, id long")
    centres = bands.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    members = stored(bands.join(centres, "band").select("band", "id", "centre"), "bands")

    def near(pairs: DataFrame) -> DataFrame:
        return _with_registers(pairs, classes).filter(_estimate("r_a", "r_b", "n_a", "n_b") >= WORTH_READING)

    def placed_by(links: DataFrame) -> DataFrame:
        """The members with the component of each and of its centre."""
        joined = connected_components(links)
        at_centre = joined.select(F.col("id").alias("centre"), F.col("component").alias("main"))
        placed = members.join(joined, "id", "left").join(at_centre, "centre", "left")
        component, main = F.coalesce("component", "id"), F.coalesce("main", "centre")
        return placed.select("band", "id", "centre", component.alias("component"), main.alias("main"))

    first = members.filter("id != centre").groupBy(F.col("id").alias("a")).agg(F.min("centre").alias("b"))
    links = _confirmed(near(first), docs)
    others = placed_by(links).filter("component != main").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    links = links.union(_confirmed(near(others.join(first, ["a", "b"], "left_anti")), docs))

    # A band is done once all its classes are joined. Elsewhere, those apart from
    # its largest component are compared with the whole band, block by block.
    placed = placed_by(links).select("band", "id", "component")
    sizes = placed.groupBy("band", "component").count().groupBy("band")
    largest = sizes.agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("n")).filter("n > 1")
    searched = placed.join(largest.drop("n"), "band")
    searched = stored(searched.join(classes.select("id", "n_shingles"), "id"), "searched")
    if searched.isEmpty():
        return links
    sets = _full_sets(searched.select(F.col("id").alias("doc_id")), docs)
    searched = stored(_with_reach(searched, sets), "reaches")
    few = stored(_within_reach(searched.filter("component != main"), searched), "few")
    searched = _within_reach(searched, few)
    left = few.union(searched.select(few.columns)).groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
    searched = stored(searched.join(left, "band", "left_semi"), "searched")
    if searched.isEmpty():
        return links
    few = few.join(searched.select("band").distinct(), "band", "left_semi")
    signed = sets.join(few.select("id").union(searched.select("id")).distinct(), "id", "left_semi").join(classes.select("id", "registers"), "id")
    few_parts, parts = _parts(few, "few"), _parts(searched, "block")
    # Blocks to compare are paired by number, so that a large band is dealt out by them.
    pairs = few_parts.join(parts, "band")
    for name in ("few", "block"):
        numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{name}_parts") - 1))
        pairs = pairs.withColumn(f"{name}_part", numbers).drop(f"{name}_parts")
    sides = pairs.join(_in_blocks(few, few_parts, signed, "few"), ["band", "few_part"]).join(
        _in_blocks(searched, parts, signed, "block"), ["band", "block_part"]
    )
    found = sides.select("band", "few", "block").mapInPandas(_search_blocks, "a long, b long")
    return links.union(stored(found, "links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents with a Jaccard similarity of 75 % or more are linked, and
    ``component_id`` is the least ``doc_id`` reachable over links; the document
    with that id is the one to keep. Texts that are NULL, empty or without
    words are linked with nothing. A row without ``doc_id`` is not linked and
    is kept, with a NULL ``component_id``.
    """
    signed = stored(texts(docs).mapInArrow(_signatures, SIGNATURE_SCHEMA), "signatures")
    classes = (
        signed.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
    )
    classes = stored(classes, "classes")
    components = connected_components(_links(classes, docs))
    placed = classes.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(placed, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    Rows that share a ``doc_id`` count as one document: one of them stays. Texts
    that are NULL, empty or without words all stay, as do rows without ``doc_id``.
    """
    found = stored(near_duplicates(docs).select("doc_id", "kept"), "near-duplicates")
    kept = docs.join(found.filter(~F.col("kept")), "doc_id", "left_anti")
    repeated = found.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(again)
