"""Packing documents into training sequences of a fixed length.

Documents are encoded once; only their piece lengths and checksums travel from there. A
document longer than a sequence is cut into full sequences and a rest. Pieces are dealt at
random into groups of bounded size, and each group is packed on its own by first-fit
decreasing: pieces by falling length, each into the first sequence with room, found in
logarithmic time through a tournament tree of the free room.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.word_ids import word_encoder
from threadscope.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
GROUP_PIECES = 4000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``size`` tokens of each ``doc_id, text``.

    A document's tokens are its ids and an end mark; a null text has the end mark only.
    """
    def cut(frames):
        encode = word_encoder(tokenizer_path).encode
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encode(text), np.uint32(END_OF_TEXT)).astype("<u4")
                total = len(ids)
                doc = None if pd.isna(doc) else int(doc)
                rows += [(doc, at, min(size, total - at), zlib.crc32(ids[at:at + size].tobytes()), total)
                         for at in range(0, total, size)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE)


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the sequence that takes it and its offset there."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [size] * (2 * leaves)
    sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    for i in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        sequence[i], offset[i] = node - leaves, size - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                   group_pieces: int = GROUP_PIECES, seed: int = 7) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` per piece.

    Every token of every row lies in exactly one piece; rows that repeat are packed as often
    as they occur, and other columns are ignored. An empty table gives no pieces. The random
    deal is written with the pieces, so a lost executor cannot change it.
    """
    pieces = cut_lineage(cut_documents(docs, tokenizer_path, size).withColumn("draw", F.rand(seed)))
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = first_fit_decreasing(frame["length"].to_numpy(), size)
        group = frame.pop("pack").iloc[0]
        return frame.assign(sequence_id=(int(group) << 32) + sequence, offset=offset)

    return (pieces.withColumn("pack", F.floor(F.col("draw") * groups)).drop("draw")
            .groupBy("pack").applyInPandas(pack, f"{PIECE}, sequence_id long, offset long"))
