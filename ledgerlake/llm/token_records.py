"""Token ids in length-delimited binary record files with an offset index.

``<folder>/records/part-00000`` and so on hold the documents in ascending id
order (null ids first), each as one record:

    uint64   payload length
    uint32   masked checksum of those 8 bytes
    payload  uint8 bytes of each token id (2 or 4); uint8 1 if the document has an id, else 0;
             int64 document id; token ids
    uint32   masked checksum of the payload

All integers are little-endian and, but for document ids, unsigned.  Token ids take 2
bytes if the tokenizer has no more than 65,536.  A checksum is the CRC-32 of the bytes, rotated
right by 15 bits plus 0xA282EAD8, so that records which themselves hold
checksums stay well checked.  ``<folder>/index`` is a Parquet table with each
record's file, offset and length, for reads in any order.

Null texts count as empty; every document ends with ``end_id``.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import scratch_dir
from ledgerlake.sources.tables import table_path

_HEAD, _ID, _SUM = "<Q", "<BBq", "<I"
_INDEX = "file string, part int, place long, doc_id long, offset long, length long, n_tokens long"


def masked(data: bytes) -> int:
    """The masked checksum of ``data``."""
    c = crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


class WordEncoder:
    """Token ids of whole texts, with each distinct space-delimited piece encoded once.

    For tokenizers whose tokens never span white space, which then adds none
    itself; the ids equal those of the text encoded in one go.
    """

    def __init__(self, definition: str, remembered: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered, self.known = Tokenizer.from_str(definition), remembered, {}
        self.words: dict[str, bytes] = {}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 65536 else 4
        self.plain = self._plain()

    def _plain(self) -> bool:
        """Whether the tokenizer lower-cases A-Z, and hands a run of letters and a full stop or comma after it to its model apart and unchanged."""
        letters, t = "abcdefghijklmnopqrstuvwxyz", self.tokenizer
        if t.normalizer is None or t.pre_tokenizer is None or any(re.search("^[a-z]", x.content.lower()) for x in t.get_added_tokens_decoder().values()):
            return False
        tried = [t.normalizer.normalize_str(f"{letters.upper()}{letters}{end}") for end in ".,"]
        return [[x for x, _ in t.pre_tokenizer.pre_tokenize_str(x)] for x in tried] == [[2 * letters, end] for end in ".,"]

    def ids(self, numbers: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", numbers).tobytes()

    def learn(self, pieces: list[str]) -> None:
        """Add ``pieces`` to what is known; plain words go straight to the model, which takes a third of the time."""
        rest = []
        for piece in pieces:
            if self.plain and (m := re.fullmatch("([A-Za-z]+)([.,]?)", piece)):
                word = m[1].lower()
                if word not in self.words:
                    self.words[word] = self.ids([x.id for x in self.tokenizer.model.tokenize(word)])
                if m[2] and m[2] not in self.words:
                    self.words[m[2]] = self.ids([x.id for x in self.tokenizer.model.tokenize(m[2])])
                self.known[piece] = self.words[word] + self.words[m[2]] if m[2] else self.words[word]
            else:
                rest.append(piece)
        for piece, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[piece] = self.ids(found.ids)

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned integers of ``width`` bytes."""
        pieces = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        if new := list(set(pieces).difference(self.known)):
            if len(self.known) > self.remembered:
                self.known.clear()
                self.words.clear()
                new = list(set(pieces))
            self.learn(new)
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The Python worker's encoder for a tokenizer; what it has learnt serves the worker's next tasks too."""
    return WordEncoder(definition)


def _write(folder: str, definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        store, root = fs.FileSystem.from_uri(folder)
        part, end = TaskContext.get().partitionId(), end_id.to_bytes(encode.width, "little")
        name = f"part-{part:05d}"
        draft, out, offset, place = f"{root}/drafts/{name}-{uuid.uuid4().hex}", None, 0, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    store.create_dir(f"{root}/drafts")
                    store.create_dir(f"{root}/records")
                    out = store.open_output_stream(draft, buffer_size=1 << 20)
                ids = encode(text.as_py() or "") + end
                payload = struct.pack(_ID, encode.width, doc_id is not None, doc_id or 0) + ids
                head = struct.pack(_HEAD, len(payload))
                record = b"".join((head, struct.pack(_SUM, masked(head)), payload, struct.pack(_SUM, masked(payload))))
                out.write(record)
                rows.append((name, part, place, doc_id, offset, len(record), len(ids) // encode.width))
                offset, place = offset + len(record), place + 1
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), *[pa.int64()] * 5))]
                yield pa.record_batch(columns, names=["file", "part", "place", "doc_id", "offset", "length", "n_tokens"])
        if out is not None:
            out.close()
            store.move(draft, f"{root}/records/{name}")  # a repeated task puts the same records in place

    return run


def write_records(docs: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into record files under the new ``folder``; returns the stored index.

    ``definition`` is the tokenizer's JSON text; ``folder`` must be one that all executors reach.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(folder, definition, end_id), _INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def records(stream) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(document id, token ids)`` of each record in an open file; raises ValueError on a bad checksum."""
    while head := stream.read(12):
        if len(head) != 12 or masked(head[:8]) != struct.unpack(_SUM, head[8:])[0]:
            raise ValueError("a record's length is damaged")
        (length,) = struct.unpack(_HEAD, head[:8])
        body = stream.read(length + 4)
        if len(body) != length + 4 or masked(body[:-4]) != struct.unpack(_SUM, body[-4:])[0]:
            raise ValueError("a record is damaged")
        width, there, doc_id = struct.unpack_from(_ID, body)
        yield doc_id if there else None, np.frombuffer(body[struct.calcsize(_ID) : -4], f"<u{width}")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                with store.open_input_stream(f"{root}/records/{name}", buffer_size=1 << 20) as stream:
                    for doc_id, ids in records(stream):
                        rows.append((doc_id, before, len(ids), crc32(ids.astype("<u4"))))
                        before += len(ids)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_summaries(index: DataFrame, folder: str) -> DataFrame:
    """Read every record back: ``(doc_id, start, n_tokens, ids_crc32)``, with ``start`` the number of ids before it."""
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    # With a number given, Spark doesn't merge these few small rows into one task that would read every file.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return starts.repartition(tasks).mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token records and return what the files hold, by document.

    ``tokenizer`` is the path of a tokenizer's JSON file; by default the 49,000-word one in ``TOKENIZER_DIR``.
    """
    folder = folder or scratch_dir(docs.sparkSession, "token-records")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    return read_summaries(write_records(docs, folder, definition, end_id), folder)


def token_record_files(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token records, summarised from the files."""
    return tokenized(spark.read.parquet(table_path(base, "documents")))
