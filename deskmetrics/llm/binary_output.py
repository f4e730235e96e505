"""Token-id matrices for training, packed best fit first and written as Parquet.

Every task packs the documents it reads, some millions of tokens at a time:
pieces are placed longest first, each into the sequence that it leaves fullest.
Nothing is shuffled, and a lost task only packs its own documents again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskmetrics.llm.packing import byte_encoding, token_ids
from deskmetrics.llm.tables import texts

SEQUENCE_TOKENS = 2048
MATRIX_SEQUENCES = 64
PACKED_AT_ONCE = 1 << 22  # tokens
PADDING = 0

_LONGS = pa.list_(pa.int64())
_FIELDS = {
    "matrix": (pa.int64(), "long"),
    "n_sequences": (pa.int64(), "long"),
    "ids": (pa.binary(), "binary"),
    "cumulative_lengths": (_LONGS, "array<long>"),
    "position_resets": (_LONGS, "array<long>"),
    "doc_ids": (_LONGS, "array<long>"),
    "doc_starts": (_LONGS, "array<long>"),
}
MATRIX_SCHEMA = ", ".join(f"{name} {kind}" for name, (_, kind) in _FIELDS.items())
SEGMENT_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, matrix long, sequence long, offset long"


class Rooms:
    """Which amounts of room open sequences have left, as a segment tree.

    A node tells whether any sequence has an amount of room in its range, so the
    least sufficient amount is found in as many steps as the tree is deep.
    """

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open: list[list[int]] = [[] for _ in range(most + 1)]
        self.used = [0] * (2 * self.leaves)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The fullest sequence with room for ``length``, and its room; it is removed."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # nothing here: go up until there is a range to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Sequences of piece numbers, each of at most ``size`` tokens in all."""
    sequences: list[list[int]] = []
    rooms = Rooms(size)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        place = rooms.take(length)
        if place is None:
            place = len(sequences), size
            sequences.append([])
        sequence, room = place
        sequences[sequence].append(piece)
        rooms.add(room - length, sequence)
    return sequences


def packed_matrices(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows of up to MATRIX_SEQUENCES sequences of ``size`` token ids.

    ====================== =====================================================
    ``ids``                the matrix, row by row, as little-endian 16-bit numbers
    ``cumulative_lengths`` tokens before each segment and in all, without padding
    ``position_resets``    where in the flat matrix each segment starts
    ``doc_ids``            each segment's document
    ``doc_starts``         tokens of that document before the segment
    ====================== =====================================================

    A document is its ids and one end; longer ones than ``size`` are cut and no id
    is lost. NULL text counts as empty. Room left in a sequence is padded with
    PADDING. ``vocabulary`` is a rank file with at most 65,536 ids.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding, number = byte_encoding(vocabulary), TaskContext.get().partitionId() << 32
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        waiting = 0

        def matrices() -> Iterator[pa.RecordBatch]:
            nonlocal number
            sequences = best_fit(np.array([len(ids) for _, _, ids in pieces], np.int64), size)
            for first in range(0, len(sequences), MATRIX_SEQUENCES):
                rows = sequences[first : first + MATRIX_SEQUENCES]
                ids = np.full(len(rows) * size, PADDING, "<u2")
                resets, inside = [], []
                for k, row in enumerate(rows):
                    at = k * size
                    for piece in row:
                        own = pieces[piece][2]
                        ids[at : at + len(own)] = own
                        resets.append(at)
                        inside.append(piece)
                        at += len(own)
                lengths = np.cumsum([0, *(len(pieces[p][2]) for p in inside)])
                origins = [pieces[p][0] for p in inside], [pieces[p][1] for p in inside]
                values = number, len(rows), ids.tobytes(), lengths, resets, *origins
                columns = [pa.array([v], kind) for v, (kind, _) in zip(values, _FIELDS.values())]
                yield pa.RecordBatch.from_arrays(columns, list(_FIELDS))
                number += 1

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(encoding, text.as_py()).astype("<u2")
                pieces += [(doc_id, at, ids[at : at + size]) for at in range(0, len(ids), size)]
                waiting += len(ids)
                if waiting >= PACKED_AT_ONCE:
                    yield from matrices()
                    pieces, waiting = [], 0
        yield from matrices()

    return texts(docs).mapInArrow(pack, MATRIX_SCHEMA)


def write_packed(docs: DataFrame, vocabulary: str, path: str, size: int = SEQUENCE_TOKENS) -> None:
    """Write the packed matrices of ``docs`` to a new folder."""
    packed_matrices(docs, vocabulary, size).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of a document lies in written matrices, with a checksum of its ids
    (as little-endian 32-bit numbers)."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m in range(batch.num_rows):
                row = {name: column[m] for name, column in zip(batch.schema.names, batch.columns)}
                ids = np.frombuffer(row["ids"].as_buffer(), "<u2")
                size = len(ids) // row["n_sequences"].as_py()
                at = np.array(row["position_resets"].values)
                lengths = np.diff(np.array(row["cumulative_lengths"].values))
                sums = [zlib.crc32(ids[a : a + k].astype("<u4")) for a, k in zip(at.tolist(), lengths.tolist())]
                columns = [row["doc_ids"].values, row["doc_starts"].values, lengths, sums]
                columns += [np.full(len(at), row["matrix"].as_py()), at // size, at % size]
                names = [f.split()[0] for f in SEGMENT_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return spark.read.schema(MATRIX_SCHEMA).parquet(path).mapInArrow(segments, SEGMENT_SCHEMA)
