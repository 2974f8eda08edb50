"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct n-grams of 4, 5 and 6 bytes of its
lower-cased text, hashed into 2^18 slots.  Each slot's log ratio says how much
more frequent it is in toxic texts.  The slots that tell the classes apart best
enter a logistic regression, with their log ratio as value.

Only labelled rows train: null labels and ids are left out, and a document
with several labels counts once for each.  If only one class is labelled, or none,
every score is the smoothed share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import scratch_dir, stored
from ledgerlake.sources.tables import table_path

SLOT_BITS = 18
LENGTHS = (4, 5, 6)
BLOCK_BYTES = 1 << 19
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _slots(data: np.ndarray) -> list[np.ndarray]:
    """For each n-gram length, the slot of the n-gram that begins at each byte."""
    wide, out = _FOLD[data].astype(np.uint64), []
    packed = np.zeros(len(data), dtype=np.uint64)
    for n in range(max(LENGTHS)):
        packed[: max(0, len(data) - n)] |= wide[n:] << np.uint64(8 * n)
        if n + 1 in LENGTHS:
            out.append((((packed + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)[: max(0, len(data) - n)])
    return out


def _features(texts: pa.Array, chosen: np.ndarray) -> Iterator[np.ndarray]:
    """For each text its distinct slots among those ``chosen`` (a mask)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, side="right")) - 1)
        bounds = at[first : last + 1] - at[first]
        found = []
        for n, slots in zip(LENGTHS, _slots(data[at[first] : at[last]])):
            place = np.flatnonzero(chosen[slots])
            row = np.searchsorted(bounds, place, side="right") - 1
            inside = place + n <= bounds[row + 1]
            found.append((row[inside] << SLOT_BITS) | slots[place[inside]])
        found = np.unique(np.concatenate(found))
        edges = np.searchsorted(found, np.arange(last - first + 1) << SLOT_BITS)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield found[a:b] & ((1 << SLOT_BITS) - 1)
        first = last


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, every = np.zeros((2, 1 << SLOT_BITS), dtype=np.int64), np.ones(1 << SLOT_BITS, dtype=bool)
    for batch in batches:
        for toxic, slots in zip(batch.column(1).to_pylist(), _features(batch.column(0), every)):
            total[toxic, slots] += 1
    used = np.flatnonzero(total.any(axis=0))
    yield pa.record_batch([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], names=["slot", "clean", "toxic"])


def log_ratios(labelled: DataFrame, features: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratio of each slot, and a mask of the ``features`` slots that tell the classes apart best."""
    rows = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    clean, toxic = rows.get(0, 0), rows.get(1, 0)
    table = labelled.mapInArrow(_counts, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, 1 << SLOT_BITS))
    counts[:, table["slot"].to_numpy(dtype=int)] = table[["clean", "toxic"]].to_numpy().T
    p, q = (counts[1] + 1) / (toxic + 2), (counts[0] + 1) / (clean + 2)
    share = (counts.sum(axis=0) + 1) / (clean + toxic + 2)
    apart = np.abs(p - q) / np.sqrt(share * (1 - share) * (1 / (toxic + 1) + 1 / (clean + 1)))
    chosen = np.zeros(1 << SLOT_BITS, dtype=bool)
    chosen[np.argsort(-apart, kind="stable")[:features]] = True
    return np.log(p / q), chosen


def _slot_lists(chosen: np.ndarray):
    @F.pandas_udf("array<int>")
    def slots(texts):
        import pandas as pd

        return pd.Series(list(_features(pa.array(texts, pa.string(), from_pandas=True), chosen)), index=texts.index, dtype=object)

    return slots


def _vectors(ratios: np.ndarray, chosen: np.ndarray):
    numbers, size = np.cumsum(chosen) - 1, int(chosen.sum())
    return F.udf(lambda slots: Vectors.sparse(size, numbers[slots], ratios[slots]), VectorUDT())


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Weight of each slot and the intercept, from ``labelled(text, label)`` with labels 0 and 1."""
    labelled = labelled.where("label IN (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    ratios, chosen = log_ratios(labelled)
    seen = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(seen) < 2:
        return np.zeros(1 << SLOT_BITS), float(np.log((seen.get(1, 0) + 1) / (seen.get(0, 0) + 1)))
    slots = stored(labelled.select(_slot_lists(chosen)("text").alias("slots"), F.col("label").cast("double").alias("label")), scratch_dir(labelled.sparkSession, "toxicity"))
    rows = slots.select(_vectors(ratios, chosen)("slots").alias("features"), "label")
    model = LogisticRegression(maxIter=60, regParam=1e-4, standardization=False).fit(rows)
    weights = np.zeros(1 << SLOT_BITS)
    weights[chosen] = model.coefficients.toArray() * ratios[chosen]
    return weights, float(model.intercept)


def toxicity(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without features.  Columns of
    ``docs`` called ``score`` or ``predicted`` are replaced.
    """
    weights, intercept = train(labelled)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        sums = np.array([weights[s].sum() for s in _features(pa.array(texts, pa.string(), from_pandas=True), weights != 0)])
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -500, 500))))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def examples(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``(text, label)`` of up to ``most`` of the ``labels(doc_id, label)``, drawn by a hash of the id."""
    drawn = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")  # bounded, so the texts needn't move


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of the training labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(table_path(base, "documents"))
    labels = spark.read.parquet(table_path(base, "labels")).where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), examples(docs, labels)).select("doc_id", "held_out", "score", "predicted")
