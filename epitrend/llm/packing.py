"""Pack tokenised documents into sequences of one length with little padding.

Documents are dealt at random into groups, and each group is packed by itself.
A document's full sequences are cut off first; what remains of all documents of
the group goes, longest first, into the first sequence with room for it.  A
tournament tree over the sequences' free room finds that sequence in a
logarithmic number of steps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.tokenizers import encoder, file_bytes

#: Documents in a group on average: enough remainders for full sequences, few enough for one task's memory.
DOCUMENTS_PER_GROUP = 4_000


class FreeRoom:
    """Tournament tree: each node holds the most free room of the bins below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; returns the bin and the room it had."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        room = most[node]
        at = node
        most[at] = room - size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return node - self.leaves, room


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """For each size, its bin and its offset there; sizes are 1 to ``capacity``."""
    tree = FreeRoom(len(sizes), capacity)
    places = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        where, room = tree.place(sizes[i])
        places[i] = (where, capacity - room)
    return places


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    A document is its text's ids by the tokenizer file, then ``end_id``; a null
    text is empty.  Returns one row per piece: ``doc_id``, ``start`` (ids of its
    document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``ids`` (little-endian unsigned 32-bit).  A sequence's pieces follow one
    another from offset 0, and what is left of ``length`` is padding.  Rows that
    repeat an id are documents of their own.  Every run on the same rows gives
    the same sequences.
    """
    content = docs.sparkSession.sparkContext.broadcast(file_bytes(tokenizer))
    groups = max(1, -(-docs.select(id_col).count() // documents_per_group))
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The hash deals the documents out; the order within a group makes reruns of a task agree.
    dealt = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
        .withColumn("mixed", F.xxhash64("doc_id", F.lit("group"), F.when(F.col("doc_id").isNull(), F.col("text"))))
        .withColumn("group", F.pmod("mixed", F.lit(groups)))
        .repartition("group")
        .sortWithinPartitions("group", "mixed", "text")
        .select("group", "doc_id", "text")
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(content.value)
        tail = np.array([end_id], dtype="<u4")
        group, sequences, rest = None, 0, []

        def rows(pieces: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(
                pieces, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            ).astype({"doc_id": "Int64"})

        def placed() -> list[tuple]:
            """The group's remainders, in sequences after its full ones."""
            at = first_fit_decreasing([len(ids) // 4 for *_, ids in rest], length)
            return [
                (doc, start, len(ids) // 4, total, (group << 32) + sequences + where, offset, ids)
                for (doc, start, total, ids), (where, offset) in zip(rest, at)
            ]

        for batch in batches:
            pieces: list[tuple] = []
            for now, doc, text in zip(batch["group"], batch["doc_id"].astype("Int64"), batch["text"]):
                if now != group:
                    pieces += placed()
                    group, sequences, rest = int(now), 0, []
                ids = np.concatenate([encode(text).astype("<u4", copy=False), tail])
                full = len(ids) // length * length
                for start in range(0, full, length):
                    pieces.append((doc, start, length, len(ids), (group << 32) + sequences, 0, ids[start : start + length].tobytes()))
                    sequences += 1
                if full < len(ids):
                    rest.append((doc, full, len(ids), ids[full:].tobytes()))
            if pieces:
                yield rows(pieces)
        if rest:
            yield rows(placed())

    return dealt.mapInPandas(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
