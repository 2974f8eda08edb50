"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of variable length, up to four bytes, with
counts of the bytes that follow.  A text's code length in a language is the exact number
of bits that its bytes cost under these frozen counts: a byte is coded after the longest
known context; where it never followed, the coder pays for an escape and tries the next
shorter one, down to 8 bits for a byte that the language lacks.  The language with the
shortest code wins.

The trees are fitted on a sample of the labelled texts, bounded in bytes and shared
equally among the languages, so the model stays small.  Texts of any length are scored
whole, in blocks of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import table_path

ORDER = 4  # bytes of context at most
BLOCK = 1 << 20
UNKNOWN = "und"


class Lane(NamedTuple):
    """Contexts of one length in all languages; a context and the byte after it are packed into one integer."""

    followed: pa.Array  # contexts with a byte that followed them in some language
    bits: np.ndarray  # what this byte costs in each language, escapes included
    contexts: pa.Array
    escapes: np.ndarray  # bits of an escape from the context in each language; 0 where it is unknown


def packed_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of all texts, the text's row, and the byte packed with those before it; zeros stand before a text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    for a in range(int(at[0]), int(at[-1]), BLOCK):
        b = min(a + BLOCK, int(at[-1]))
        keys = np.zeros(b - a, dtype=np.int64)
        for back in range(ORDER + 1):
            piece = data[max(0, a - back) : max(0, b - back)]
            keys[len(keys) - len(piece) :] |= piece.astype(np.int64) << 8 * back
        for place in range(ORDER):
            early = at[:-1] + place
            early = early[(early < at[1:]) & (early >= a) & (early < b)] - a
            keys[early] &= (1 << 8 * (place + 1)) - 1
        yield np.repeat(np.arange(len(texts)), np.diff(np.clip(at, a, b))), keys


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch["language"].to_numpy()
        for rows, keys in packed_blocks(batch["text"]):
            found, n = np.unique(keys | (language[rows].astype(np.int64) << 8 * (ORDER + 1)), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(n)], names=["gram", "n"])


def _places(of: pa.Array, values: np.ndarray) -> np.ndarray:
    """Where each value stands in ``of``; -1 if it doesn't."""
    return pc.fill_null(pc.index_in(pa.array(values), value_set=of), -1).to_numpy()


def context_tree(keys: np.ndarray, counts: np.ndarray, least: int) -> list[Lane]:
    """Lanes by length of context, from the counts of the longest ones.

    ``keys`` are distinct; ``counts`` has a column for each language.  A language
    knows a context that it has seen ``least`` times.
    """
    levels = []
    for k in range(ORDER, -1, -1):
        keys, place = np.unique(keys & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        summed = np.zeros((len(keys), counts.shape[1]))
        np.add.at(summed, place, counts)
        counts = summed
        levels.append((keys, counts))
    lanes, lower = [], None
    for k, (keys, counts) in enumerate(reversed(levels)):
        first = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        total, kinds = np.add.reduceat(counts, first), np.add.reduceat(counts > 0, first, dtype=float)
        known = total >= (least if k else 1)
        every = np.maximum(total + kinds, 1)
        escapes = np.where(known, np.log2(every / np.maximum(kinds, 1)), 0)
        shorter = 8.0 if lower is None else lower.bits[_places(lower.followed, keys & ((1 << 8 * k) - 1))]
        bits = np.where(known[group] & (counts > 0), np.log2(every[group] / np.maximum(counts, 1)), escapes[group] + shorter)
        kept = known.any(axis=1)
        lower = Lane(pa.array(keys[kept[group]]), bits[kept[group]], pa.array((keys >> 8)[first][kept]), escapes[kept])
        lanes.append(lower)
    return lanes


def train(labelled: DataFrame, sample_bytes: int = 16_000_000, least: int = 4) -> tuple[list[str], list[Lane]]:
    """The languages of ``labelled(text, lang)`` in code point order, and their context tree.

    Null texts and languages are left out.  About ``sample_bytes`` are read, drawn as
    whole texts by their hash and shared equally among the languages.
    """
    labelled = labelled.where("text <> '' AND lang IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["size"] for r in labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], []
    shares = labelled.sparkSession.createDataFrame([(x, k, min(1.0, sample_bytes / len(languages) / sizes[x])) for k, x in enumerate(languages)], "lang string, language int, share double")
    sample = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    table = sample.select("text", "language").mapInArrow(_counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    gram, n = table["gram"].to_numpy(dtype=np.int64), table["n"].to_numpy(dtype=float)
    keys, place = np.unique(gram & ((1 << 8 * (ORDER + 1)) - 1), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[place, gram >> 8 * (ORDER + 1)] = n
    return languages, context_tree(keys, counts, least) if len(keys) else []


def code_lengths(texts: pa.Array, lanes: list[Lane]) -> np.ndarray:
    """Bits that each text takes in each language."""
    languages = lanes[0].bits.shape[1]
    total = np.zeros((len(texts), languages))
    for rows, keys in packed_blocks(texts):
        cost, left = np.zeros((len(keys), languages)), np.arange(len(keys))
        for k in range(ORDER, -1, -1):
            now = keys[left] & ((1 << 8 * (k + 1)) - 1)
            place = _places(lanes[k].followed, now)
            cost[left[place >= 0]] += lanes[k].bits[place[place >= 0]]
            left, now = left[place < 0], now[place < 0] >> 8
            place = _places(lanes[k].contexts, now)
            cost[left[place >= 0]] += lanes[k].escapes[place[place >= 0]]
        cost[left] += 8
        total += np.column_stack([np.bincount(rows, weights=c, minlength=len(texts)) for c in cost.T])
    return total


def identified(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's probability if all are equally likely beforehand.

    Texts that are null or hold no letter get ``und`` and score 0, as do all if nothing is
    labelled.  Of languages with equal code lengths the first by code point is taken.
    Columns of ``docs`` called ``lang_pred`` or ``score`` are replaced.
    """
    languages, lanes = train(labelled)
    if not lanes:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))

    @F.pandas_udf("language int, score double")
    def shortest(texts):
        import pandas as pd

        bits = code_lengths(pa.array(texts, pa.string(), from_pandas=True), lanes)
        longer = bits - bits.min(axis=1, keepdims=True)
        return pd.DataFrame({"language": bits.argmin(axis=1).astype(np.int32), "score": 1 / np.exp2(-longer).sum(axis=1)})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    names = F.array(*map(F.lit, languages))
    best = docs.drop("lang_pred", "score").withColumn("_best", shortest("text"))
    return best.withColumns({"lang_pred": F.when(letters, names[F.col("_best.language")]).otherwise(UNKNOWN),
                             "score": F.when(letters, F.col("_best.score")).otherwise(0.0)}).drop("_best")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language; a third of the ids is held out of training."""
    docs = spark.read.parquet(table_path(base, "documents"))
    rest = F.crc32(F.col("doc_id").cast("string")) % 3
    learnt = docs.where(rest != 1)
    return identified(docs.select("doc_id", "text", F.coalesce(rest == 1, F.lit(False)).alias("held_out")), learnt).select("doc_id", "held_out", "lang_pred", "score")
