"""Pack tokenised documents into training sequences of several context sizes.

Documents longer than the largest context fill sequences of their own; what is left of each is
routed to the smallest context that holds it. Contexts are packed from the longest rest to the
shortest: the gap behind it is filled with the longest shorter rests that fit, then with a piece cut
from the shortest one, so nearly every sequence is full. Sequences of one context are dealt into
steps of equal numbers of tokens.

Every task packs the documents it reads; texts are neither shuffled nor gathered.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
END_ID = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS_AT_ONCE = 1000

PIECES = {"start": "long", "length": "long", "ids": "binary", "doc_tokens": "long", "sequence_id": "long",
          "offset": "long", "context": "int", "step_id": "long"}


class Tokenizer:
    """Byte-level BPE with the vocabulary in ``folder``."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text, closed by ``END_ID``."""
        return np.array([*self.encoding.encode_ordinary(text), END_ID], "<u4")


class Packer:
    """Places documents' pieces into one task's sequences; ``first_id`` starts its sequence ids."""

    def __init__(self, first_id: int, contexts: tuple[int, ...] = CONTEXTS) -> None:
        self.contexts, self.first_id = contexts, first_id
        self.opened = dict.fromkeys(contexts, 0)
        self.sequence = self.step = self.context = self.filled = 0

    def _new(self, context: int) -> tuple[int, int]:
        """Ids of a new sequence of this context size and of the training step it belongs to."""
        sequence = self.first_id + sum(self.opened.values())
        # Steps hold sequences of one context size, so each size has its own series of step ids.
        step = self.opened[context] * context // STEP_TOKENS * len(self.contexts) + self.contexts.index(context)
        self.opened[context] += 1
        return sequence, self.first_id + step

    def place(self, lengths: list[int]) -> Iterator[tuple[int, int, int, int, int, int, int]]:
        """Yield (document, start, length, sequence_id, offset, context, step_id) for documents of
        these lengths. A last sequence with room left stays open for the next call's documents."""
        largest, rests = self.contexts[-1], []
        for document, length in enumerate(lengths):
            for start in range(0, length - largest + 1, largest):
                sequence, step = self._new(largest)
                yield document, start, largest, sequence, 0, largest, step
            if rest := length % largest:
                rests.append((rest, document, length - rest))
        rests.sort()
        while rests:
            gap = self.context - self.filled
            if not gap:
                length, document, start = rests.pop()
                self.context, self.filled = next(c for c in self.contexts if c >= length), 0
                self.sequence, self.step = self._new(self.context)
            elif fits := bisect_right(rests, gap, key=lambda r: r[0]):
                length, document, start = rests.pop(fits - 1)
            else:
                length, document, start = rests.pop(0)
                insort(rests, (length - gap, document, start + gap))
                length = gap
            yield document, start, length, self.sequence, self.filled, self.context, self.step
            self.filled += length


def packed(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents (doc_id, text): one row per piece, with PIECES' columns.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers, ``start`` counts
    the document's ids before it, ``doc_tokens`` all of them with the closing id. A null text is an
    empty one and yields its closing id alone; repeated rows are packed each. A sequence not filled
    to its context, at most one per task, is for the trainer to pad. The vocabulary is read from
    ``tokenizer_dir`` on the workers, by default the folder in the environment variable
    TOKENIZER_DIR.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        packer = Packer(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                rows = batch.slice(first, DOCUMENTS_AT_ONCE)
                ids = [tokenizer.encode(t or "") for t in rows.column("text").to_pylist()]
                document, start, length, sequence, offset, context, step = zip(*packer.place([len(i) for i in ids]))
                pieces = [ids[d][s:s + n].tobytes() for d, s, n in zip(document, start, length)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(document)), pa.array(start, "int64"), pa.array(length, "int64"),
                     pa.array(pieces, "binary"), pa.array([len(ids[d]) for d in document], "int64"),
                     pa.array(sequence, "int64"), pa.array(offset, "int64"), pa.array(context, "int32"),
                     pa.array(step, "int64")],
                    names=["doc_id", *PIECES])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in PIECES.items())
    return documents.select("doc_id", "text").mapInArrow(pack, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {fields}")


def piece_checksums(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``packed`` with a CRC-32 in place of their ids."""
    return packed(documents, tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id")
