"""Token ids as independent zstandard frames with a seek table.

A file holds one frame per document (its ids as little-endian unsigned 32-bit
integers), then a skippable frame with the document ids, then the seek table of the
public zstandard seekable format: per frame its compressed size, its size and a
checksum, and a nine-byte footer. Any zstandard tool can decompress the file, and a
reader fetches only the frames of the documents it wants.
"""

from __future__ import annotations

import struct
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.shared_files import new_file, open_file
from strata.session import scratch_path

_SEEK_MAGIC, _SEEK_FRAME, _ID_FRAME = 0x8F92EAB1, 0x184D2A5E, 0x184D2A50
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
_ID = np.dtype([("known", "u1"), ("doc_id", "<i8")])
_CACHED_WORDS = 500_000
_MARKS = ".,;:!?|&%$*#)"


class WordEncoder:
    """Encodes texts as the tokenizer does, one distinct word at a time.

    For tokenizers whose splits keep runs of letters and runs of punctuation apart, never cross white
    space and ignore case, such as a word-end BPE over bytes. Words of letters go straight to the
    tokenizer's model, all others through the whole tokenizer. Ids of half a million words are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._known: dict[bytes, bytes] = {}
        self._letters: dict[int, str] = {}

    def _letter(self, char: str) -> str:
        """How the model's vocabulary writes a letter; nothing if its lower case isn't a letter."""
        small = char.lower()
        return self._symbols(small)[0][0] if small.isalpha() else ""

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(_MARKS)
        if core.isalpha() and (core.isascii() or unicodedata.is_normalized("NFC", core)):
            if not core.isascii():
                letters = self._letters
                for char in set(core) - letters.keys():
                    letters[char] = self._letter(char)
                parts = [letters[char] for char in core]
                core = "".join(parts) if all(parts) else ""
            else:
                core = core.lower()
            if core:
                tail = word[len(text.rstrip(_MARKS).encode()) :]
                return np.array([token.id for token in self._tokenizer.model.tokenize(core)], "<u4").tobytes() + (self._ids(tail) if tail else b"")
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _ids(self, word: bytes) -> bytes:
        known = self._known
        if (ids := known.get(word)) is None:
            if len(known) > _CACHED_WORDS:
                known.clear()
            ids = known[word] = self._word(word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers; none for NULL."""
        data = (text or "").encode("utf-8", "replace")
        # Special tokens look like <|this|> and, unlike words, heed case.
        words = (data if b"<|" in data else data.lower()).split()
        found, at = list(map(self._known.get, words)), -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            found[at] = self._ids(words[at])
        return b"".join(found)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file."""
    return WordEncoder(path)


def write_frames(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs in the given order; returns how many documents and ids."""
    compress = zstandard.ZstdCompressor(level=3).compress
    entries, ids, total = [], [], 0
    for doc, payload in documents:
        frame = compress(payload)
        out.write(frame)
        entries.append((len(frame), len(payload), xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF))
        ids.append((doc is not None, doc or 0))
        total += len(payload) // 4
    listed = np.array(ids, _ID).tobytes()
    out.write(struct.pack("<II", _ID_FRAME, len(listed)) + listed)
    table = np.array(entries, _ENTRY).tobytes() + struct.pack("<IBI", len(entries), 0x80, _SEEK_MAGIC)
    out.write(struct.pack("<II", _SEEK_FRAME, len(table)) + table)
    return len(entries), total


class FrameReader:
    """Reads a file of token frames; ``doc_ids`` are in file order, None for NULL."""

    def __init__(self, source):
        self._source, end = source, source.size()
        source.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEK_MAGIC or flags != 0x80:
            raise ValueError("no seek table with checksums at the end of the file")
        table = end - 9 - count * _ENTRY.itemsize
        source.seek(table)
        self._entries = np.frombuffer(source.read(count * _ENTRY.itemsize), _ENTRY)
        listed = table - 8 - count * _ID.itemsize
        source.seek(listed - 8)
        if struct.unpack("<II", source.read(8)) != (_ID_FRAME, count * _ID.itemsize):
            raise ValueError("the list of documents doesn't fit the seek table")
        self.doc_ids = [int(i) if known else None for known, i in np.frombuffer(source.read(count * _ID.itemsize), _ID)]
        self._starts = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        self._decompress = zstandard.ZstdDecompressor().decompress

    def read(self, index: int) -> np.ndarray:
        """The ids of the document at a position, after checking its frame."""
        packed, size, check = self._entries[index]
        self._source.seek(int(self._starts[index]))
        payload = self._decompress(self._source.read(int(packed)))
        if len(payload) != size or xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {index} is damaged")
        return np.frombuffer(payload, "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, and write files in ascending doc_id order.

    ``docs`` has integer ``doc_id`` and ``text``; NULL and empty texts hold the end id alone, and
    rows that share a doc_id or have none stay separate (NULL first). Returns the files:
    ``file``, ``first_id``, ``n_docs`` and ``n_ids``. An empty table makes no files.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc, text) for part in parts for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()))
        first = next(rows, None)
        if first is None:
            return
        encoder, end = word_encoder(tokenizer), struct.pack("<I", end_id)
        with new_file(folder, ".tokens.zst") as (name, out):
            n_docs, n_ids = write_frames(out, ((doc, encoder.encode(text) + end) for doc, text in chain([first], rows)))
        yield pa.RecordBatch.from_pydict({"file": [name], "first_id": pa.array([first[0]], pa.int64()), "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = f"{folder}/files"
    ordered.mapInArrow(run, "file string, first_id long, n_docs long, n_ids long").write.parquet(files)
    return spark.read.parquet(files)


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files listed by ``write_token_files`` back, a document per row.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as stored).
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for name, start in zip(part.column("file").to_pylist(), part.column("start").to_pylist()):
                with open_file(name) as source:
                    reader, starts, sizes, checks = FrameReader(source), [], [], []
                    for index in range(len(reader.doc_ids)):
                        ids = reader.read(index)
                        starts.append(start)
                        sizes.append(len(ids))
                        checks.append(zlib.crc32(ids.tobytes()))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (reader.doc_ids, starts, sizes, checks)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so this order is over a short list.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(F.col("file")).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_ids(file: str, doc_ids: set[int]) -> dict[int, list[int]]:
    """The ids of chosen documents of one file, reading only their frames."""
    with open_file(file) as source:
        reader = FrameReader(source)
        return {doc: reader.read(i).tolist() for i, doc in enumerate(reader.doc_ids) if doc in doc_ids}
