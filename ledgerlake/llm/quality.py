"""Quality filter by importance resampling with hashed n-gram models.

Two generative models count hashed words, punctuation runs and word pairs: one
over all texts (raw), one over up to ``examples`` texts labelled good (target).  A text's
log-weight is the mean log ratio of its n-grams under the two, times
``length``, so long texts are not favoured.  Gumbel noise, fixed for each
document and seed, is added and the ``k`` largest sums are sampled: this draws
``k`` documents without replacement in proportion to their weights.

``k`` is the number of documents whose log-weight reaches what all but a share
``lost`` of the good texts reach, less 5% of the way from there to the middle of the
bad ones.  Null and word-less texts have log-weight 0 and null ids draw
their noise from the text.  Without good labels all weights are 0 and every document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import scratch_dir, stored
from ledgerlake.llm.words import PUNCTUATED, ngrams, word_blocks
from ledgerlake.sources.tables import table_path

SLOTS = 1 << 16
# Occurrences added to a slot's count and to what was expected, so that rare n-grams say little
PRIOR = 10


def _grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the slots of its words and word pairs."""
    for block in word_blocks(texts, PUNCTUATED):
        ones = (block.hashes % np.uint64(SLOTS)).astype(np.int32)
        twos = (ngrams(block.hashes, 2) % np.uint64(SLOTS)).astype(np.int32)
        for a, b in zip(block.rows[:-1].tolist(), block.rows[1:].tolist()):
            yield np.concatenate((ones[a:b], twos[a : max(a, b - 1)]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, SLOTS), dtype=np.int64)
    for batch in batches:
        for good, slots in zip(batch.column(1).to_pylist(), _grams(batch.column(0))):
            found = np.bincount(slots, minlength=SLOTS) if len(slots) > 5000 else None
            for k in (0, 1) if good else (0,):
                if found is None:
                    np.add.at(total[k], slots, 1)
                else:
                    total[k] += found
    used = np.flatnonzero(total[0])
    yield pa.record_batch([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], names=["slot", "raw", "target"])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of each slot's share in the good texts and in all, from ``docs(text, good)``."""
    table = docs.select("text", "good").mapInArrow(_count, "slot long, raw long, target long").groupBy("slot").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()  # one row for each slot at most
    counts = np.zeros((2, SLOTS))
    counts[:, table["slot"].to_numpy(dtype=int)] = table[["raw", "target"]].to_numpy().T
    if not counts[1].any():
        return np.zeros(SLOTS)
    expected = counts[0] * counts[1].sum() / counts[0].sum()
    return np.log((counts[1] + PRIOR) / (expected + PRIOR))


def kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest number in the only column of ``values``, found by counting in ever narrower bins."""
    name = values.columns[0]
    low, high, above = *values.agg(F.min(name), F.max(name)).first(), 0
    while high > low and (width := (high - low) / 1000) > 1e-12:
        inside = values.where((F.col(name) >= low) & (F.col(name) <= high))
        bins = inside.groupBy(F.least(F.lit(999), F.floor((F.col(name) - low) / width)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if above + b["n"] >= k:
                low, high = b["low"], b["high"]
                break
            above += b["n"]
    return low


def weighed(docs: DataFrame, ratios: np.ndarray, length: float, seed: int) -> DataFrame:
    """``docs`` with ``log_weight`` and ``draw``, the log-weight plus the document's Gumbel noise."""

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([length * ratios[s].mean() if len(s) else 0.0 for s in _grams(pa.array(texts, pa.string(), from_pandas=True))])

    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), "text")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.withColumn("log_weight", log_weight("text")).withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))


def resampled(docs: DataFrame, labels: DataFrame, length: float = 100.0, lost: float = 0.001, examples: int = 20_000, seed: int = 7) -> DataFrame:
    """``docs`` with ``log_weight``, ``draw`` and ``sampled``; ``labels(doc_id, quality)`` marks good texts with 1.

    Columns of ``docs`` with these names are replaced.
    """
    quality = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    drawn = quality.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).withColumn("good", F.lit(True))  # bounded, so the texts needn't move
    ratios = log_ratios(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good")))
    weights = weighed(docs, ratios, length, seed)
    scores = stored(weights.select("doc_id", "log_weight", "draw"), scratch_dir(docs.sparkSession, "quality"))
    marked = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    middle = {r["quality"]: r["q"] for r in scores.join(marked, "doc_id").groupBy("quality").agg(F.percentile_approx("log_weight", F.array(F.lit(lost), F.lit(0.5)), 10000).alias("q")).collect()}
    border = middle[1][0] if 1 in middle else float("-inf")
    if len(middle) == 2:  # texts that the model hasn't counted score a little lower
        border -= 0.05 * max(0.0, border - middle[0][1])
    k = scores.where(F.col("log_weight") >= border).count()
    lowest = kth_largest(scores.select("draw"), k) if k else float("inf")
    return weights.withColumn("sampled", F.col("draw") >= lowest)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's importance weight and whether it is sampled."""
    docs, labels = (spark.read.parquet(table_path(base, t)) for t in ("documents", "labels"))
    return resampled(docs.select("doc_id", "text"), labels).select("doc_id", "log_weight", "sampled")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The sampled documents, with their own columns."""
    own = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")
    return resampled(own, labels).where("sampled").select("document.*")
