"""Packing of tokenized documents into training sequences of several lengths.

Documents are routed to context-size tiers. A long document fills whole
windows of the largest size; what is left of it goes to the smallest window
that holds it. Each tier's windows are then packed, the gap behind a long
remainder is filled from shorter tiers, and sequences of one size are dealt
into step groups of equal attention cost. Packing streams through a partition
with a bounded pool of remainders, so no shuffle is needed and a lost task is
simply run again.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm.pretokens import PATTERN, SPECIAL
from starweave.session import read_table

#: Sequence lengths, longest first; every sequence has exactly one of them,
#: but for the last few of a partition, which are shorter powers of two.
WINDOWS = (2048, 1024, 512, 256)
#: Tokens that one optimizer step takes from a tier.
STEP_TOKENS = 16_384
#: Tokens of document remainders that a task holds before it packs them.
POOL_TOKENS = 1 << 20
#: Token id that ends every document.
END_ID = 1

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()),
                     ("window", pa.int32()), ("step_group", pa.int64())])
PIECE_COLUMNS = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long, window int, step_group long")


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: str):
        with open(ranks, "rb") as f:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        pattern = PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
        self.bpe = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=table,
                                     special_tokens={SPECIAL: len(table)})

        self.plain = os.path.splitext(ranks)[0] + ".json"

    def encode(self, text: str | None) -> bytes:
        try:
            ids = self.bpe.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # its pattern search gives up on about a million blanks in a row
            ids = np.array(tokenizer(self.plain).encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def encoder(ranks: str) -> Encoder:
    """One encoder per rank file and worker process."""
    return Encoder(ranks)


class Packer:
    """Packs the documents of one partition; every token lands in one sequence.

    A piece is ``(doc, start, ids, doc_tokens)`` with ``ids`` as bytes.
    """

    def __init__(self, windows=WINDOWS, step_tokens=STEP_TOKENS, first_id: int = 0):
        self.windows = sorted(windows, reverse=True)
        self.step_tokens = step_tokens
        self.next_sequence = self.next_group = first_id
        self.pool: list[tuple[int, int]] = []  # (tokens, index into held), shortest first
        self.held: dict[int, tuple] = {}
        self.serial = self.pooled = 0
        self.sequences: list[list[tuple]] = []

    def add(self, doc, ids: bytes) -> None:
        total, longest, start = len(ids) // 4, self.windows[0], 0
        while total - start >= longest:
            self.sequences.append([(doc, start, ids[4 * start:4 * (start + longest)], total)])
            start += longest
        if start < total:
            self.hold((doc, start, ids[4 * start:], total))

    def hold(self, piece: tuple) -> None:
        self.serial += 1
        self.held[self.serial] = piece
        self.pooled += len(piece[2]) // 4
        insort(self.pool, (len(piece[2]) // 4, self.serial))

    def take(self, at: int, most: int) -> tuple:
        """Remove the piece at ``at`` of the pool, or its first ``most`` tokens."""
        tokens, key = self.pool.pop(at)
        doc, start, ids, total = self.held.pop(key)
        self.pooled -= tokens
        if tokens > most:
            self.hold((doc, start + most, ids[4 * most:], total))
            ids = ids[:4 * most]
        return doc, start, ids, total

    def fill(self, window: int) -> list[tuple]:
        """One sequence of exactly ``window`` tokens: the longest pieces that
        fit, then a cut of the shortest remaining one."""
        sequence, gap = [], window
        while gap:
            at = bisect_right(self.pool, (gap, self.serial + 1)) - 1
            piece = self.take(max(at, 0), gap)
            sequence.append(piece)
            gap -= len(piece[2]) // 4
        return sequence

    def pack(self) -> None:
        """Pack the pool tier by tier; less than one longest window stays."""
        while self.pooled >= self.windows[0]:
            longest = self.pool[-1][0]
            tier = min((w for w in self.windows if w >= longest), default=self.windows[0])
            self.sequences.append(self.fill(tier))

    def finish(self) -> None:
        """Pack all; the last tokens go to ever shorter powers of two, so that
        nothing is padded."""
        self.pack()
        while self.pooled:
            self.sequences.append(self.fill(1 << (self.pooled.bit_length() - 1)))

    def drain(self) -> Iterator[tuple]:
        """Rows of the finished sequences, numbered and dealt to step groups."""
        by_window: dict[int, list] = {}
        for sequence in self.sequences:
            by_window.setdefault(sum(len(p[2]) for p in sequence) // 4, []).append(sequence)
        self.sequences = []
        for window, sequences in sorted(by_window.items(), reverse=True):
            groups = -(-len(sequences) * window // self.step_tokens)
            # Attention costs the square of each piece; dealing there and back
            # from the costliest on gives every group nearly the same cost.
            sequences.sort(key=lambda s: -sum(len(p[2]) ** 2 for p in s))
            for i, sequence in enumerate(sequences):
                turn, place = divmod(i, groups)
                group = self.next_group + (groups - 1 - place if turn % 2 else place)
                offset = 0
                for doc, start, ids, total in sequence:
                    yield (doc, start, len(ids) // 4, ids, total, self.next_sequence, offset,
                           window, group)
                    offset += len(ids) // 4
                self.next_sequence += 1
            self.next_group += groups


def pack_documents(documents: DataFrame, ranks: str | None = None, windows=WINDOWS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """The pieces of all documents, with their token ids and their places.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``window`` (the sequence's
    length) and ``step_group``. Every document ends with id 1, so a null or
    empty text gives one piece of one token. Repeated rows are packed as
    separate documents. ``ranks`` is a byte-level rank file present on every
    machine (default: ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``), with the
    same vocabulary beside it as a ``.json`` tokenizer file.
    Sequence and group numbers start at partition number x 2^40.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks or os.path.join(os.environ["TOKENIZER_DIR"],
                                               "byte_bpe_50k.tiktoken")).encode
        packer = Packer(windows, step_tokens, TaskContext.get().partitionId() << 40)

        def rows():
            columns = list(zip(*packer.drain())) or [[]] * len(_PIECES)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)

        unwritten = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                packer.add(doc, ids)
                unwritten += len(ids) // 4
                if unwritten >= POOL_TOKENS:
                    packer.pack()
                    yield rows()
                    unwritten = 0
        packer.finish()
        yield rows()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_COLUMNS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of all ``documents`` lies in the training sequences,
    with a checksum of each piece's ids in place of the ids."""
    return piece_digests(pack_documents(read_table(spark, tables_dir, "documents")))


def piece_digests(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "window", "step_group")
