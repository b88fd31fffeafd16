"""Documents packed into training sequences of a fixed number of tokens.

Pieces are put into classes by how many of them a sequence holds: class ``k`` has the lengths from
``capacity / (k + 1)``, exclusive, to ``capacity / k``, and each of its sequences takes exactly
``k`` pieces. A document is cut where whole sequences end. If what is left would leave more than a
few tokens of its place empty, it is cut again at the largest length that fills its place.

Every task fills the sequences of its own pieces. What is left over, less than one sequence of each
class, goes to fewer and fewer tasks in the same way. The last one joins the remaining pieces end to
end and leaves only sequences of a power of two tokens that are not full.

Defined results: a null text counts as an empty one; each document ends with the end token, so an
empty one has one piece of one token. Texts are read whole. Rows with the same key are packed one
by one, null keys are kept, and an empty table gives no pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.piece_tokenizer import shared_tokenizer
from lapsewise.llm.storage import documents_of, stored

CAPACITY = 2048
SLACK = 4
SEQUENCES_A_TASK = 1024  # of left-over pieces; a task leaves fewer than one for each class, about 90
ROWS_AT_ONCE = 512
ID_BYTES = 4


class Piece(NamedTuple):
    doc_id: object
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (self._replace(length=length, token_ids=self.token_ids[:length * ID_BYTES]),
                self._replace(start=self.start + length, length=self.length - length,
                              token_ids=self.token_ids[length * ID_BYTES:]))


def piece_lengths(tokens: int, capacity: int = CAPACITY, slack: int = SLACK) -> list[int]:
    """Lengths of the pieces of a document, in order; each leaves at most ``slack`` tokens of its place empty."""
    lengths, left = [capacity] * (tokens // capacity), tokens % capacity
    while left:
        places = capacity // left
        length = left if capacity // places - left <= slack else capacity // (places + 1)
        lengths.append(length)
        left -= length
    return lengths


def full_sequences(pieces: Iterator[Piece], capacity: int, left: list[Piece]) -> Iterator[list[Piece]]:
    """Sequences with all their places taken; pieces without one are added to ``left`` in the end."""
    waiting: dict[int, list[Piece]] = {}
    for piece in pieces:
        places = capacity // piece.length
        held = waiting.setdefault(places, [])
        held.append(piece)
        if len(held) == places:
            yield waiting.pop(places)
    left += [piece for places in sorted(waiting) for piece in waiting[places]]


def joined_sequences(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pieces end to end, cut where a sequence is full; the end is cut to powers of two."""
    total = sum(piece.length for piece in pieces)
    waiting = pieces[::-1]
    while total:
        room = min(capacity, 1 << total.bit_length() - 1)
        total -= room
        sequence = []
        while room:
            piece = waiting.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                waiting.append(rest)
            sequence.append(piece)
            room -= piece.length
        yield sequence


def _packer(read, key: str, kind: pa.DataType, capacity: int, number: int, last: bool):
    """A task's function: packs the pieces that ``read`` gives, in the given round of packing."""
    names = [*Piece._fields, "sequence_id", "offset"]
    types = [kind, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sequence_id = (number << 56) + (TaskContext.get().partitionId() << 32)
        left: list[Piece] = []
        for source in (full_sequences(read(batches), capacity, left), joined_sequences(left, capacity) if last else ()):
            for sequence in source:
                offset = 0
                for piece in sequence:
                    yield *piece, sequence_id, offset
                    offset += piece.length
                sequence_id += 1
        if not last:
            yield from ((*piece, None, None) for piece in left)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in rows(batches):
            held.append(row)
            if len(held) == ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    return pack, f"doc_id {key}, start bigint, length bigint, doc_tokens bigint, token_ids binary, " \
                 "sequence_id bigint, offset bigint"


def pack_documents(docs: DataFrame, vocabulary_path: str, end_token: int, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = CAPACITY, slack: int = SLACK,
                   sequences_a_task: int = SEQUENCES_A_TASK) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, token_ids (little-endian 32-bit), sequence_id and offset.

    ``start`` counts the document's tokens before the piece, ``offset`` those of the sequence;
    ``doc_tokens`` includes the end token. The vocabulary is one in which white space only parts words.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = documents_of(docs, id_column, text_column)
    key = rows.schema["doc_id"].dataType.simpleString()
    kind = rows.limit(0).select("doc_id").toArrow().schema.field(0).type
    end = end_token.to_bytes(ID_BYTES, "little")

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        tokenizer = shared_tokenizer(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = (column.slice(at, ROWS_AT_ONCE).to_pylist() for column in batch.columns)
                for doc_id, tokens in zip(ids, tokenizer.encode([text or "" for text in texts])):
                    tokens += end
                    total, start = len(tokens) // ID_BYTES, 0
                    for length in piece_lengths(total, capacity, slack):
                        yield Piece(doc_id, start, length, total,
                                    tokens[start * ID_BYTES:(start + length) * ID_BYTES])
                        start += length

    def read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            yield from map(Piece._make, zip(*(column.to_pylist() for column in batch.columns)))

    packed = stored(rows.mapInArrow(*_packer(read_texts, key, kind, capacity, 0, last=False)), "packed")
    placed, number, most = packed.where("sequence_id is not null"), 0, math.inf
    while tokens := packed.where("sequence_id is null").agg(F.sum("length")).first()[0]:
        tasks, number = min(most, math.ceil(tokens / (capacity * sequences_a_task))), number + 1
        most = max(1, tasks // 2)
        left = packed.where("sequence_id is null").select(*Piece._fields).coalesce(tasks)
        packed = stored(left.mapInArrow(*_packer(read_pieces, key, kind, capacity, number, last=tasks == 1)), "packed")
        placed = placed.union(packed.where("sequence_id is not null"))
    return placed
