"""Packing documents into training sequences by their lengths alone.

Only the histogram of lengths decides how documents share sequences, so the
planning costs the same for a thousand documents or a trillion. Lengths are
placed longest first, each into the patterns with most room left; a pattern
stands for all sequences filled alike. Every document then finds its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.tables import stored, texts

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SPECIAL = {"<|endoftext|>": 50256}
# Splits text into letters, digits, other signs and white space, each with a
# leading space, as the vocabulary expects; possessive repeats avoid backtracking.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long"


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``.tiktoken`` rank file, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's ids and the end-of-document id, as little-endian 32-bit numbers."""
    ids = encoding.encode_to_numpy(text, allowed_special="all")
    return np.append(ids, END_OF_DOCUMENT).astype("<u4")


class Place(NamedTuple):
    """Where pieces of one length go: those ranked ``rank`` and on, ``each`` per
    sequence, fill sequences from ``sequence``, starting at ``offset``."""

    length: int
    rank: int
    sequence: int
    offset: int
    each: int


def plan_packs(histogram: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[Place]:
    """Place every length of the histogram, longest first, where most room is left.

    New sequences are opened only when no open one has room. Each step fills all
    sequences of a pattern alike, so the plan's size follows the number of
    different lengths, not the counts.
    """
    packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # room -> (count, contents)

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and (room := max(r for r in packs if packs[r])) >= length:
            count, contents = packs[room].pop()
            used = min(count, left)
            if used < count:
                packs[room].append((count - used, contents))
            each = 1
            if contents[-1][0] == length:
                each, contents = each + contents[-1][1], contents[:-1]
            packs[room - length].append((used, (*contents, (length, each))))
            left -= used
        if left:
            each = size // length
            for count, filled in ((left // each, each), (1, left % each)):
                if count and filled:
                    packs[size - filled * length].append((count, ((length, filled),)))

    ranks: dict[int, int] = defaultdict(int)
    plan, sequence = [], 0
    for _, patterns in sorted(packs.items()):
        for count, contents in patterns:
            offset = 0
            for length, each in contents:
                plan.append(Place(length, ranks[length], sequence, offset, each))
                ranks[length] += count * each
                offset += length * each
            sequence += count
    return sorted(plan)


def document_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens: position, length and checksum.

    NULL text counts as empty and leaves the end-of-document id alone. ``nth``
    counts the pieces of a length within a ``task``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, encoding = TaskContext.get().partitionId(), byte_encoding(vocabulary)
        seen: dict[int, int] = defaultdict(int)
        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(encoding, text.as_py())
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return texts(docs).mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Documents over ``size`` tokens are cut into full pieces and a rest; no token
    is lost or repeated. ``vocabulary`` is a rank file that every executor can open.
    """
    pieces = stored(document_pieces(docs, vocabulary, size), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    # At most one row per possible length comes to the driver.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_packs(histogram, size), np.int64).reshape(-1, len(Place._fields))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first, sequence, offset, each = plan[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            nth = rank - first
            placed = [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *placed], [*names, "sequence_id", "offset"])

    ranked = pieces.join(counts.select("length", "task", "before"), ["length", "task"])
    return ranked.select(*names, (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, ", ".join(f"{c} long" for c in [*names, "sequence_id", "offset"])
    )
