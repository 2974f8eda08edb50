"""Language-model scores by stupid backoff, from n-gram counts over the whole corpus.

The corpus is dealt out twice: documents to shelves (some 32 MB of text each), and
n-grams to buckets by their hash.  Each shelf sends its distinct n-grams with their
counts to the buckets; a bucket adds them up and answers every shelf with the totals;
the shelf then scores its documents.  A frequent n-gram is thus one entry for each shelf,
and no count table is ever sent whole to one place.

A word's score is log(c(context, word) / c(context)) with the longest context for which
the n-gram occurs ``least`` times or more, plus log(``alpha``) for each context given up; the last
resort is the word's share of the corpus.  Null and word-less texts score 0 over 0 words.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import scratch_dir, stored
from ledgerlake.llm.words import SPACED, ngrams, word_blocks
from ledgerlake.sources.tables import table_path

SHELF_BYTES = 32 << 20
ZSTD = pa.Codec("zstd", 1)


def packed(values: np.ndarray, noise: int = 0) -> bytes:
    """64-bit integers with their first bytes together, then their second ones, compressed; the ``noise`` lowest bytes can't be and stay as they are."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    return bytes([noise]) + planes[:noise].tobytes() + ZSTD.compress(planes[noise:].tobytes(), asbytes=True)


def unpacked(data: pa.Buffer, n: int) -> np.ndarray:
    """The ``n`` integers that ``packed`` was given, as unsigned ones."""
    noise = data[0]
    planes = np.empty((8, n), np.uint8)
    planes[:noise] = np.frombuffer(data, np.uint8, noise * n, 1).reshape(noise, n)
    planes[noise:] = np.frombuffer(ZSTD.decompress(data[1 + noise * n :], (8 - noise) * n), np.uint8).reshape(8 - noise, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


class Block(NamedTuple):
    """The words of some consecutive texts, as hashes."""

    rows: np.ndarray  # index of each text's first word, and the number of words
    hashes: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``n`` words within a text: index of the first word, and hash."""
        left = np.repeat(self.rows[1:], np.diff(self.rows)) - np.arange(len(self.hashes))
        first = np.flatnonzero(left >= n)
        return first, ngrams(self.hashes, n)[first]


def _blocks(column: pa.ChunkedArray) -> list[Block]:
    return [Block(words.rows, words.hashes) for chunk in column.chunks for words in word_blocks(chunk, SPACED)]


def _distinct(blocks: list[Block], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all n-grams of 1, 2, ... ``order`` words in ascending order, and where each begins among the sorted ones (and their number)."""
    grams = np.concatenate([block.grams(n)[1] for block in blocks for n in range(1, order + 1)] or [np.zeros(0, np.uint64)])
    grams.sort()
    new = np.ones(len(grams) + 1, dtype=bool)
    new[1:-1] = grams[1:] != grams[:-1]
    begins = np.flatnonzero(new)
    return grams[begins[:-1]], begins


def _ask(order: int, bucket_bits: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes, begins = _distinct(_blocks(table["text"]), order)
        noise = (64 - len(hashes).bit_length()) // 8  # hashes lie about 2**64 / len(hashes) apart
        edges = np.searchsorted(hashes >> np.uint64(64 - bucket_bits), np.arange((1 << bucket_bits) + 1, dtype=np.uint64))
        rows = []
        for bucket, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
            if b > a:
                rows.append((key[0].as_py(), bucket, b - a, packed(np.diff(hashes[a:b], prepend=np.uint64(0)), noise), packed(np.diff(begins[a : b + 1]))))
        return pa.Table.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["shelf", "bucket", "n", "hashes", "counts"])

    return run


def _unpacked(table: pa.Table, name: str) -> list[np.ndarray]:
    return [unpacked(x.as_buffer(), n) for x, n in zip(table[name], table["n"].to_pylist())]


def _answer(table: pa.Table) -> pa.Table:
    hashes = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in _unpacked(table, "hashes")])
    _, which = np.unique(hashes, return_inverse=True)
    totals = np.bincount(which, weights=np.concatenate(_unpacked(table, "counts"))).astype(np.int64)[which]
    ends = np.cumsum(table["n"].to_numpy())
    return table.select(["shelf", "bucket", "n"]).append_column("totals", pa.array([packed(x) for x in np.split(totals, ends[:-1])], pa.binary()))


def _score(order: int, least: int, alpha: float):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        blocks = _blocks(texts["text"])
        hashes, _ = _distinct(blocks, order)
        totals = np.concatenate([*_unpacked(answers.sort_by("bucket"), "totals"), np.zeros(0, np.uint64)])
        sums, words, resorts = [], [], []
        for block in blocks:
            n = len(block.hashes)
            firsts, counts = [], np.zeros((order, n))  # counts of the n-grams that begin with each word
            for k in range(order):
                first, grams = block.grams(k + 1)
                turn = np.argsort(grams)  # looked up in ascending order, which is several times faster
                counts[k, first[turn]] = totals[np.searchsorted(hashes, grams[turn])]
                firsts.append(first)
            score, open_ = np.zeros(n), np.ones(n, dtype=bool)
            for k in range(order - 1, 0, -1):  # contexts of k words; the first k words of a text have none
                first = firsts[k][open_[firsts[k] + k]]
                known = counts[k, first] >= least
                here = first[known]
                score[here + k] += np.log(counts[k, here] / counts[k - 1, here])
                open_[here + k] = False
                score[first[~known] + k] += log(alpha)
            score[open_] += np.log(counts[0, open_])
            length = np.diff(block.rows)
            row = np.repeat(np.arange(len(length)), length)
            sums.append(np.bincount(row, score, len(length)))
            words.append(length)
            resorts.append(np.bincount(row[open_], minlength=len(length)))
        columns = [pa.array(np.concatenate([*x, np.zeros(0, t)]), pa.from_numpy_dtype(t)) for x, t in ((words, np.int64), (sums, np.float64), (resorts, np.int64))]
        return pa.table([texts["doc_id"], *columns], names=["doc_id", "n_words", "sum", "resorts"])

    return run


def backoff_scores(docs: DataFrame, order: int = 3, least: int = 2, alpha: float = 0.4) -> DataFrame:
    """``(doc_id, n_words, log_score, per_word)`` for ``docs(doc_id, text)``: the sum of its words' scores, and their mean."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shelves, bucket_bits = 1 + size // SHELF_BYTES, max(1, (order * size // SHELF_BYTES).bit_length())
    shelf = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "text"), F.lit(shelves)).alias("shelf")
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", shelf)
    asked = placed.groupBy("shelf").applyInArrow(_ask(order, bucket_bits), "shelf long, bucket long, n long, hashes binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "shelf long, bucket long, n long, totals binary")
    scores = placed.groupBy("shelf").cogroup(answers.groupBy("shelf")).applyInArrow(_score(order, least, alpha), "doc_id long, n_words long, sum double, resorts long")
    scores = stored(scores, scratch_dir(docs.sparkSession, "lm-scores"))
    words = scores.agg(F.sum("n_words")).first()[0] or 1
    total = F.col("sum") - F.col("resorts") * log(words)
    return scores.select("doc_id", "n_words", total.alias("log_score"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Every document's score under the corpus' own trigram model."""
    return backoff_scores(spark.read.parquet(table_path(base, "documents")))
