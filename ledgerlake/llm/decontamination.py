"""Benchmark decontamination: find and cut out benchmark passages through full-text indexes of the corpus.

Words are runs of ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]`` after lower-casing A-Z.  A
benchmark item's windows are its runs of ten consecutive words; an item with fewer
is one window.  A task indexes its documents shard by shard (a few MB of text):
only words that some window holds, in runs as long as the shortest window, can be
part of an occurrence, so the rest is left out of the index.  All windows are then
searched backwards at once, their occurrences located and merged into spans.

The benchmark is taken in blocks of bounded size, each sent to the tasks in its own
pass.  Null texts have no words; items without an id mark words as hit but aren't
listed; rows of one item id count as one item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.fm_index import FMIndex
from ledgerlake.llm.words import ALPHANUMERIC, Words, word_blocks
from ledgerlake.sources.tables import table_path

WINDOW = 10
# Benchmark text sent to the tasks in one pass.
PASS_BYTES = 32 << 20
_FOUND = "_n_words long, _spans binary, _items array<string>"


class Windows:
    """The distinct windows of some benchmark items, as numbers of their words, and the items of each."""

    def __init__(self, ids: list[str | None], texts: pa.Array):
        rows, owners = [], []
        for block in word_blocks(texts, ALPHANUMERIC):
            for k, (a, b) in enumerate(zip(block.rows[:-1].tolist(), block.rows[1:].tolist())):
                for start in range(a, max(a + 1, b - WINDOW + 1) if b > a else a):
                    rows.append(block.hashes[start : min(start + WINDOW, b)])
                    owners.append(ids[block.first + k])
        self.vocabulary = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)
        self.items: list[list[str]] = []
        places: dict[bytes, int] = {}
        for row, owner in zip(rows, owners):
            k = places.setdefault(row.tobytes(), len(places))
            if k == len(self.items):
                self.items.append([])
            if owner is not None:
                self.items[k].append(owner)
        self.lengths = np.array([len(k) // 8 for k in places], dtype=np.int64)
        self.phrases = np.zeros((len(places), WINDOW), dtype=np.int64)
        for k, row in enumerate(places):
            self.phrases[k, : len(row) // 8] = self.numbers(np.frombuffer(row, np.uint64))
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """2, 3, ... for words of the vocabulary, else 0."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 2, 0)

    def occurrences(self, block: Words) -> tuple[np.ndarray, np.ndarray]:
        """Windows and first words of all occurrences in the block's texts."""
        maybe = np.flatnonzero(self.hint[(block.hashes >> np.uint64(44)).astype(np.int64)]) if len(self.lengths) else np.zeros(0, np.int64)
        number = self.numbers(block.hashes[maybe]) if len(maybe) else maybe
        place, number = maybe[number > 0], number[number > 0]
        # Runs of known words within a text
        text = np.searchsorted(block.rows, place, side="right")
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] != place[:-1] + 1) | (text[1:] != text[:-1])
        run = np.cumsum(new) - 1
        enough = np.bincount(run)[run] >= self.lengths.min(initial=WINDOW) if len(run) else new[:0]
        place, number, run = place[enough], number[enough], run[enough]
        if not len(place):
            return place, place
        at = np.arange(len(place)) + np.cumsum(np.concatenate(([0], run[1:] != run[:-1])))
        sequence, words = np.ones(at[-1] + 1, dtype=np.int64), np.zeros(at[-1] + 1, dtype=np.int64)  # 1 stands between runs
        sequence[at], words[at] = number, place
        index = FMIndex(sequence)
        low, high = index.search(self.phrases, self.lengths)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        suffix = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return window, words[index.locate(suffix)]


def _search(windows: Windows, ahead: int, cut: int | None):
    """Rows with what this and earlier passes found in their last three columns; ``cut``: the text column to cut, if any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, earlier = batch.column(ahead), batch.column(ahead + 2).to_pylist()
            items, counts, spans, cleaned = batch.column(ahead + 3).to_pylist(), [], [], []
            for block in word_blocks(texts, ALPHANUMERIC):
                window, first = windows.occurrences(block)
                change = np.zeros(len(block.hashes) + 1, dtype=np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + windows.lengths[window], -1)
                covered = np.cumsum(change) > 0  # over the whole block: a window may end where the next text begins
                row = np.searchsorted(block.rows, first, side="right") - 1
                for r, w in set(zip(row.tolist(), window.tolist())):
                    items[block.first + r] = [*(items[block.first + r] or ()), *windows.items[w]]
                touched = set(row.tolist())
                for k, (a, b) in enumerate(zip(block.rows[:-1].tolist(), block.rows[1:].tolist())):
                    counts.append(b - a)
                    old = np.frombuffer(earlier[block.first + k] or b"", np.int64).reshape(-1, 2)
                    if k in touched or len(old):
                        hit = np.zeros(b - a + 2, dtype=np.int8)
                        hit[1:-1] = covered[a:b]
                        for x, y in old:
                            hit[x + 1 : y + 1] = 1
                        old = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
                    spans.append(old.astype(np.int64).tobytes())
                    if cut is not None:
                        text, end = block.data[block.texts[k] : block.texts[k + 1]], 0
                        if len(old):
                            parts = []
                            for x, y in old.tolist():
                                parts.append(text[end : block.starts[a + x] - block.texts[k]].tobytes())
                                end = block.ends[a + y - 1] - block.texts[k]
                            text = b"\n".join((*parts, text[end:].tobytes())).decode()
                            cleaned.append(text)
                        else:
                            cleaned.append(None)
            columns = batch.columns[: ahead + 1]
            if cut is not None:
                columns[ahead] = pa.array([a.as_py() if b is None else b for a, b in zip(texts, cleaned)], pa.string())
            found = [pa.array(counts, pa.int64()), pa.array(spans, pa.binary()), pa.array([sorted(set(x or ())) for x in items], pa.list_(pa.string()))]
            yield pa.record_batch([*columns, *found], names=batch.schema.names)

    return run


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, cut: bool = False) -> DataFrame:
    """``docs``, whose last column is the text, with ``_n_words``, ``_spans`` (pairs of first and last word, as 64-bit integers) and ``_items``.

    With ``cut`` the spans are taken out of the text, a line break in their place.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string"), F.col("text")).where("text IS NOT NULL")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // PASS_BYTES
    found = docs.selectExpr("*", "0L AS _n_words", "CAST(NULL AS BINARY) AS _spans", "CAST(NULL AS ARRAY<STRING>) AS _items")
    schema = StructType([*docs.schema, *StructType.fromDDL(_FOUND)])
    for k in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        texts = pa.concat_arrays(part.column(1).chunks) if part.num_rows else pa.array([], pa.string())
        windows = Windows(part.column(0).to_pylist(), texts)
        found = found.mapInArrow(_search(windows, len(docs.columns) - 1, 0 if cut and k == blocks - 1 else None), schema)
    return found


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the words inside benchmark windows and a digest of the items found."""
    docs, benchmark = (spark.read.parquet(table_path(base, t)) for t in ("documents", "benchmark"))
    found = benchmark_spans(docs.select("doc_id", "text"), benchmark)
    length = F.udf(lambda spans: int(np.diff(np.frombuffer(spans, np.int64).reshape(-1, 2)).sum()), "long")
    return found.select(
        "doc_id", F.col("_n_words").alias("n_words"), F.when(F.octet_length("_spans") > 0, length("_spans")).otherwise(0).alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("_items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.octet_length("_spans") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``, and ``n_chars`` (where there is one) counted anew."""
    others = [c for c in docs.columns if c != "text"]
    cut = benchmark_spans(docs.select(*others, "text"), benchmark, cut=True)
    if "n_chars" in others:
        cut = cut.withColumn("n_chars", F.when(F.octet_length("_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
