"""Token ids in binary files with a fixed number of bits per id.

A file holds the ids of many documents in a row, packed into the fewest bits
that the vocabulary needs.  Ids lie in blocks that start at whole bytes, so
any range of ids can be unpacked by itself with numpy:

    "TOKBITS1" | blocks | ends, ids and has_id of the documents | offsets of the blocks | footer

``ends`` are the running id counts after each document.  All integers are
little-endian 64-bit; has_id is one byte per document.  The footer holds
bits per id, ids per block, ids in all, documents, and the places of the
two indexes.  A reader starts with the footer and fetches the blocks it needs.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from .components import prepare, stored

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16
FOOTER = 6
#: Words whose ids a task remembers.
MEMORY = 1 << 19
#: Between two solid characters a space always begins a new token, so texts can be encoded in these pieces.
JOINT = re.compile(r"(?<=\S) (?=\S)")
RARE_SPACE = re.compile(r"[^\S \n]")


def _byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_SYMBOLS = _byte_symbols()
#: Marks that begin a new token after a letter.
MARKS = ".,;:!?%&$#*|"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, one after the other from the lowest bit on."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(each.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int, first: int = 0) -> np.ndarray:
    """``count`` ids from the id at place ``first`` on, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count, first * bits // 8).astype("<u4")
    at = np.arange(first, first + count, dtype=np.int64) * bits
    raw = np.r_[np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)].astype(np.uint64)
    value = np.zeros(count, np.uint64)
    for k in range((bits + 14) // 8):
        value |= raw[(at >> 3) + k] << np.uint64(8 * k)
    return ((value >> (at & 7).astype(np.uint64)) & np.uint64(2**bits - 1)).astype("<u4")


class Pieces(dict):
    """The ids of words that follow a space, found when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.marks = tokenizer, {"": b""}

    def _merged(self, part: str) -> bytes:
        symbols = part.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        # letters are one token run, and so are the marks after them, so the merges apply to each directly
        word = piece.rstrip(MARKS)
        if word.isalpha():
            end = piece[len(word):]
            if end not in self.marks:
                self.marks[end] = self._merged(end)
            found = (dict.get(self, word) if end else None) or self._merged(" " + word)
            if end:
                self[word] = found
                found += self.marks[end]
        else:
            found = array("I", self.tokenizer.encode(" " + piece, add_special_tokens=False).ids).tobytes()
        self[piece] = found
        return found


class Encoder:
    """A tokenizer that remembers the ids of words."""

    def __init__(self, path: str):
        # Spark runs one task per core, so the tokenizer needs no threads of its own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.known = Pieces(self.tokenizer)
        # words are exact for byte-level vocabularies, which split texts before spaces and change no character
        kind = type(self.tokenizer.pre_tokenizer).__name__
        self.by_word = kind == "ByteLevel" and self.tokenizer.normalizer is None \
            and not self.tokenizer.pre_tokenizer.add_prefix_space

    def whole(self, text: str) -> bytes:
        """The ids that the tokenizer gives for a text in one piece."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The same ids, as little-endian unsigned 32-bit integers, word by word where that is exact."""
        if not self.by_word or self.special and self.special.search(text):
            return self.whole(text)
        loose = "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " \
            or RARE_SPACE.search(text)
        first, *rest = JOINT.split(text) if loose else text.split(" ")
        if len(self.known) > MEMORY:
            self.known.clear()
        return self.whole(first) + b"".join(map(self.known.__getitem__, rest))


class Writer:
    """Writes one file, block by block."""

    def __init__(self, folder: str, name: str, bits: int):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.out = system.open_output_stream(f"{path}/{name}")
        self.out.write(MAGIC)
        self.bits, self.at, self.count = bits, len(MAGIC), 0
        self.blocks: list[int] = []
        self.ends: list[int] = []
        self.ids: list[int | None] = []
        self.waiting: list[bytes] = []
        self.held = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.count += len(ids) // 4
        self.ends.append(self.count)
        self.ids.append(doc_id)
        if self.held >= 8 * BLOCK_IDS:
            self._write(False)

    def _write(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        stop = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for start in range(0, stop, BLOCK_IDS):
            self.blocks.append(self.at)
            block = pack(ids[start: min(start + BLOCK_IDS, stop)], self.bits)
            self.out.write(block)
            self.at += len(block)
        self.waiting, self.held = [ids[stop:].tobytes()], len(ids) - stop

    def close(self) -> None:
        self._write(True)
        index = self.at
        documents = np.array(self.ends, "<i8").tobytes() + np.array([i or 0 for i in self.ids], "<i8").tobytes() \
            + np.array([i is not None for i in self.ids], np.int8).tobytes()
        self.out.write(documents)
        self.out.write(np.array(self.blocks, "<i8").tobytes())
        footer = [self.bits, BLOCK_IDS, self.count, len(self.ids), index, index + len(documents)]
        self.out.write(np.array(footer, "<i8").tobytes())
        self.out.close()


class Reader:
    """Random access to the ids of one file."""

    def __init__(self, folder: str, name: str):
        system, path = fs.FileSystem.from_uri(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{name} is not a token file")
        footer = np.frombuffer(self.file.read_at(8 * FOOTER, size - 8 * FOOTER), "<i8").tolist()
        self.bits, self.block, self.count, n, self.index, blocks = footer
        raw = self.file.read_at(17 * n, self.index)
        self.ends, self.ids = np.frombuffer(raw, "<i8", n), np.frombuffer(raw, "<i8", n, 8 * n)
        self.has_id = np.frombuffer(raw, np.int8, n, 16 * n)
        self.blocks = np.frombuffer(self.file.read_at(size - 8 * FOOTER - blocks, blocks), "<i8")

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids at places start to stop - 1."""
        if start >= stop:
            return np.zeros(0, "<u4")
        low, high = start // self.block, (stop - 1) // self.block
        at = int(self.blocks[low])
        end = int(self.blocks[high + 1]) if high + 1 < len(self.blocks) else self.index
        data = self.file.read_at(end - at, at)
        # full blocks take whole bytes, so ids run on from one block to the next
        return unpack(data, self.bits, stop - start, start - low * self.block)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0) -> tuple[str, DataFrame]:
    """Encode whole texts and write them in order of doc_id; returns the folder and its list of files.

    Reads ``doc_id`` and ``text``.  A null text has only the end id; rows
    without a doc_id come first; equal ids follow each other in the order of
    their texts' hashes.  A file's name holds its task attempt, and only the
    files of finished attempts are in the list, so a task that is lost and
    runs again neither damages nor doubles anything.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = fresh_dir(spark, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder, writer = Encoder(tokenizer), None
        name = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.bits"
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                writer = writer or Writer(folder, name, encoder.bits)
                writer.add(doc_id, encoder.encode(text or "") + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [name], "documents":
                                              [len(writer.ids)], "ids": [writer.count]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    return folder, stored(rows.mapInArrow(write, "part long, file string, documents long, ids long"), "token-list")


def read_token_files(folder: str, files: DataFrame) -> DataFrame:
    """One row per document, from the files: doc_id, start, n_tokens, ids_crc32, file, place (in the file).

    ``start`` counts the ids of all earlier documents.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                reader = Reader(folder, name)
                starts = np.r_[0, reader.ends[:-1]]
                first = 0
                while first < len(starts):
                    # whole documents, about eight blocks of ids at a time
                    last = max(first + 1, int(np.searchsorted(reader.ends, starts[first] + 8 * reader.block)))
                    low, ends = int(starts[first]), reader.ends[first:last]
                    data = memoryview(reader.read(low, int(ends[-1])).tobytes())
                    crc = [zlib.crc32(data[4 * (a - low): 4 * (b - low)]) for a, b in
                           zip(starts[first:last].tolist(), ends.tolist())]
                    n = len(crc)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(reader.ids[first:last], mask=reader.has_id[first:last] == 0),
                        pa.array(starts[first:last] + before), pa.array(ends - starts[first:last]),
                        pa.array(crc, pa.int64()), pa.array([name] * n), pa.array(starts[first:last])],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "file", "place"])
                    first = last

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("part", "file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, file string, place long"
    return files.repartition("file").mapInArrow(read, schema)


def token_documents(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token files and describe each document as the files have it."""
    return read_token_files(*write_token_files(docs, tokenizer, end_id))
