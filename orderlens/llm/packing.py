"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised once, those longer than a sequence are cut, and the
pieces are placed by best-fit decreasing: longest first, each into the open
sequence that it fills best.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

#: Distinct chunks whose ids a worker remembers; bounds its memory.
REMEMBERED = 800_000
#: A space inside a run of white space, where a text may not be cut.
INNER_SPACE = re.compile(r"\s \s")

#: How the vocabulary splits a text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class ChunkEncoder(dict):
    """Token ids of whole texts, as little-endian unsigned 32-bit integers in bytes.

    The byte-level vocabulary never joins a space to the characters before it, so a text is
    encoded chunk by chunk, each starting at a space, and repeated chunks are looked up here.
    Texts in which white space surrounds a space are encoded whole.
    """

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(ranks_path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = self._ids(" " + chunk)
        return ids

    def encode(self, text: str) -> bytes:
        if INNER_SPACE.search(text):
            return self._ids(text)
        if len(self) > REMEMBERED:
            self.clear()
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def _encoder(ranks_path: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker."""
    return ChunkEncoder(ranks_path)


def cut_points(n_tokens: int, size: int) -> list[int]:
    """Starts of a document's pieces: all pieces are full but the first."""
    first = n_tokens % size or size
    return [0, *range(first, n_tokens, size)]


def reading_order(docs: DataFrame, run_rows: int = 2_000) -> Column:
    """A text that sorts like the runs of about ``run_rows`` neighbouring rows in the files that ``docs`` is read from."""
    file = F.regexp_extract(F.input_file_name(), "[^/]*$", 0)
    run = F.call_function("div", F.monotonically_increasing_id(), F.lit(run_rows))
    return F.concat_ws("/", file, *[F.lpad(n.cast("string"), 20, "0") for n in (F.input_file_block_start(), run)])


def tokenized_pieces(docs: DataFrame, ranks_path: str, size: int = 2048, end_id: int = 0,
                     run: Column | None = None) -> DataFrame:
    """Per row of ``docs`` its pieces (doc_id, piece, start, length, ids_crc32) of at most ``size`` ids.

    A document is the ids of its whole text and then ``end_id``; a null text counts as empty.  With ``run``, such as
    reading_order, the pieces also have its value in a column of that name.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks_path)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text, part in zip(batch["doc_id"], batch["text"], batch["run"]):
                ids = memoryview(encoder.encode(text or "") + end)
                starts = cut_points(len(ids) // 4, size)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), part))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "run"])
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, run string"
    marked = docs.select(F.col("doc_id").cast("long"), "text", (F.lit("") if run is None else run).alias("run"))
    pieces = marked.mapInPandas(encode, schema)
    return pieces.drop("run") if run is None else pieces


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed longest first.

    A segment tree over capacities 1 to ``size`` counts the open sequences by the room they have
    left, so the tightest one that still fits is found in logarithmic time.
    """
    leaves = 1 << max(1, int(size).bit_length())
    count = [0] * (2 * leaves)
    open_by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            count[node] += by
            node >>= 1

    def tightest(need: int) -> int:
        """The smallest room of at least ``need`` that an open sequence has; 0 if none."""
        node = need + leaves
        if count[node]:
            return need
        while node > 1:
            if not node & 1 and count[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if count[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return 0

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        room = tightest(length)
        if room:
            number = open_by_room[room].pop()
            change(room, -1)
        else:
            number, room, opened = opened, size, opened + 1
        sequence[i], offset[i] = number, size - room
        if room > length:
            open_by_room[room - length].append(number)
            change(room - length, 1)
    return sequence, offset


def pack(pieces: DataFrame, size: int = 2048, group_rows: int = 50_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Pieces are dealt at random, by a hash, into groups of about ``group_rows`` that are packed side by side;
    each group leaves about one sequence partly filled, so the loss is below one in ten thousand.
    """
    pieces = tables.stored(pieces)
    groups = max(1, round(pieces.count() / group_rows))
    key = tables.free_name(pieces, "_group")

    def place(number: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), size)
        return rows.drop(columns=key).assign(sequence_id=(int(number[0]) << 40) + sequence, offset=offset)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn(key, F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy(key).applyInPandas(place, f"{columns}, sequence_id long, offset long")


def pack_runs(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, where sequences keep the order of the pieces' runs.

    Each ``run`` is packed by itself, and the sequences of an earlier run have smaller numbers.  Within a run, copies of
    a document are packed apart from each other, so no sequence holds a text twice.
    """
    pieces = tables.stored(pieces)
    place = F.monotonically_increasing_id()  # the sorted partition's number and the row's place in it
    number = F.shiftright(place, 33) * (1 << 22) + place.bitwiseAND(F.lit((1 << 33) - 1))
    numbers = tables.stored(pieces.select("run").distinct().orderBy("run").withColumn("number", number))

    def place_run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable")
        copy = rows.groupby(["doc_id", "piece", "ids_crc32"], dropna=False).cumcount().to_numpy()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        opened = 0
        for n in range(copy.max() + 1):  # first all first copies, then all second ones, ...
            own = copy == n
            sequence[own], offset[own] = best_fit(rows["length"].to_numpy()[own], size)
            sequence[own] += opened
            opened = sequence[own].max() + 1
        return rows.drop(columns=["run", "number"]).assign(
            sequence_id=rows["number"].to_numpy() * (1 << 26) + sequence, offset=offset)

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.join(numbers, "run").groupBy("number").applyInPandas(place_run, columns)


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    docs = tables.read(spark, folder, "documents")
    return pack(tokenized_pieces(docs, tokenizer_file()))
