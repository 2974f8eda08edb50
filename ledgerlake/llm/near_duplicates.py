"""Near-duplicate documents: banded min-hashes, sequential Bayesian pruning, exact confirmation.

1. Each text becomes the set of its word shingles, a digest of that set and a
   signature of 100 min-hashes.  Texts with equal sets form one class, so exact
   copies, however many, are a single row from here on.
2. Signatures are cut into bands.  Classes that share a band are candidates.
   Each band's classes are compared with one class drawn for that band, so a
   large group of copies gives a number of pairs in proportion to its size.
3. A candidate pair's signatures are compared batch by batch.  After each batch
   the pair is dropped if the posterior probability that it reaches the
   threshold has fallen below ``miss``.
4. Survivors are confirmed on the full shingle sets, by integer arithmetic.
5. Linked classes form components.  Classes that share a band but lie in
   different components are then compared too, block by block inside a task, so
   no link is lost to step 2 and pairs that don't link never leave the task.

Null or word-less texts have an empty set and link with nothing.  A null id
takes part like any other but never names a component.  Rows with one id are
treated as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import connected_components, scratch_dir, stored
from ledgerlake.llm.words import SPACED, mix, ngrams, word_blocks
from ledgerlake.sources.tables import table_path

HASHES = 100
BATCH = 20
# Classes that a task compares with as many others at a time
BLOCK = 256

_FLIP = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None]
_TIMES = (mix(np.arange(501, HASHES + 501, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def band_rows(percent: int, miss: float) -> int:
    """The most rows a band can have while a pair at the threshold shares no band with probability ``miss`` at most."""
    fits = [r for r in range(1, 21) if (1 - (percent / 100) ** r) ** (HASHES // r) <= miss]
    return max(fits, default=1)


def least_matches(percent: int, miss: float) -> list[int]:
    """For 0, 20, 40, ... compared hashes: the fewest matches that keep a pair.

    With a uniform prior, a pair with m of n equal min-hashes has a similarity
    of at least t with probability P(Binomial(n + 1, t) <= m).
    """
    t, out = percent / 100, [0]
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, 0
        while True:
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if total >= miss:
                break
            m += 1
        out.append(m)
    return out


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``width`` words; a shorter text is one shingle."""
    for block in word_blocks(texts, SPACED):
        hashes = ngrams(block.hashes, width)
        for a, b in zip(block.rows[:-1].tolist(), block.rows[1:].tolist()):
            if b - a >= width:
                yield np.unique(hashes[a : b - width + 1])
            else:
                yield ngrams(block.hashes[a:b], b - a) if b > a else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Min-hashes of a set of 64-bit hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [((values[k : k + 8192] ^ _FLIP) * _TIMES).min(axis=1) for k in range(0, len(values), 8192)]
    return np.minimum.reduce(parts)


def digest(shingles: bytes) -> bytes | None:
    """What tells one set of shingles from another; None for the empty set."""
    return blake2b(shingles, digest_size=16).digest() if shingles else None


def _profiles(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                digests.append(digest(s.tobytes()))
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())], schema=schema)

    return run


def _sets(width: int):
    schema = pa.schema([("digest", pa.binary()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                sets = [s.tobytes() for s in shingle_sets(batch.column(1).slice(k, 500), width)]
                yield pa.record_batch([pa.array([digest(s) for s in sets], pa.binary()), pa.array(sets, pa.binary())], schema=schema)

    return run


def _promising(percent: int, miss: float):
    needed = least_matches(percent, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, HASHES) for k in (2, 3))
            left, matches = np.arange(len(batch)), np.zeros(len(batch), dtype=int)
            for k in range(HASHES // BATCH):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[left] += (a[left, part] == b[left, part]).sum(axis=1)
                left = left[matches[left] >= needed[k + 1]]
            yield batch.select([0, 1]).take(pa.array(left))

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _compared(rows: int, percent: int, miss: float):
    """The links between two blocks of classes (or within one), as far as they join different components."""
    needed = least_matches(percent, miss)

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, least = table["id"].to_numpy(), table["component"].to_numpy().copy()
        own, first, second = table["own"].to_numpy(), key[1].as_py(), key[2].as_py()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        bands = np.ascontiguousarray(signatures[:, : HASHES // rows * rows]).view([("", np.uint32)] * rows)
        bands = np.stack([np.unique(bands[:, k], return_inverse=True)[1] for k in range(bands.shape[1])], axis=1)
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        sizes, found = np.array([len(s) for s in sets]), []
        for x in np.flatnonzero(own == first):
            others = (own == second) & (least != least[x]) & (100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x]))
            others = np.flatnonzero(others)
            others = others[(bands[others] == bands[x]).any(axis=1)]
            same = signatures[others] == signatures[x]
            keep = np.all([same[:, : k * BATCH].sum(axis=1) >= needed[k] for k in range(1, len(needed))], axis=0)
            for y in others[keep]:
                if least[x] != least[y]:
                    common = int((sets[y][np.minimum(np.searchsorted(sets[y], sets[x]), sizes[y] - 1)] == sets[x]).sum())
                    if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                        found.append((ids[x], ids[y]))
                        least[least == least[y]] = least[x]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _links(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the threshold."""
    def both(frame: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            frame = frame.join(table.select(F.col("id").alias(end), F.col(column).alias(f"of_{end}")), end)
        return frame.select("a", "b", "of_a", "of_b")

    near = both(pairs, signatures, "signature").mapInArrow(_promising(percent, miss), "a long, b long")
    return both(near, sets, "shingles").mapInArrow(_confirmed(percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more are linked; ``component_id`` is the smallest id
    reachable and ``kept`` marks the document that has it.
    """
    folder = scratch_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(docs.mapInArrow(_profiles(width), "doc_id long, n_shingles long, digest binary, signature binary"), f"{folder}/profiles")
    classes = stored(
        profiles.where("digest is not null").groupBy("digest", "n_shingles", "signature").agg(F.min("doc_id").alias("doc_id")).withColumn("id", F.monotonically_increasing_id()),
        f"{folder}/classes")

    rows = band_rows(percent, miss)
    keys = [F.xxhash64(F.lit(k), F.substring("signature", 4 * rows * k + 1, 4 * rows)) for k in range(HASHES // rows)]
    bands = classes.select("id", F.col("n_shingles").alias("n"), F.explode(F.array(*keys)).alias("band"))
    drawn = bands.groupBy("band").agg(F.count("*").alias("members"), F.min(F.struct(F.xxhash64("id", "band"), "id", "n")).alias("drawn"))
    shared = stored(
        bands.join(drawn.where("members > 1"), "band").select("band", "id", "n", F.col("drawn.id").alias("other"), F.col("drawn.n").alias("other_n")),
        f"{folder}/shared")
    # One document of each class has its id, but so may others: the digest tells whose set it is.
    wanted = classes.join(shared.select("id").distinct(), "id", "left_semi").select("id", "digest", F.col("doc_id").alias("named"))
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("named")), "left_semi")
    found_sets = texts.mapInArrow(_sets(width), "digest binary, shingles binary").dropDuplicates(["digest"])
    sets = stored(found_sets.join(wanted, "digest").select("id", "shingles"), f"{folder}/sets")

    close = F.expr(f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)")
    pair = F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
    tried = shared.where("id <> other").where(close).select(*pair).distinct()
    links = stored(_links(tried, classes, sets, percent, miss), f"{folder}/links-drawn")
    found = stored(connected_components(links, f"{folder}/components-drawn"), f"{folder}/found")

    # What is left to compare: classes that share a band with one of another component.
    placed = shared.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_ = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    near = connected_components(placed.join(open_, "band").select(F.col("id").alias("a"), F.col("other").alias("b")), f"{folder}/neighbourhoods")
    near = near.select(F.col("node").alias("id"), F.col("component").alias("place"))
    blocks = near.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = near.join(blocks, "place").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks"))).join(found.withColumnRenamed("node", "id"), "id", "left")
    members = members.join(classes.select("id", "signature"), "id").join(sets, "id").select(
        "place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"), "own", "id", F.coalesce("component", "id").alias("component"), "signature", "shingles")
    pairs = members.withColumn("first", F.least("own", "with")).withColumn("second", F.greatest("own", "with")).drop("with")
    rest = pairs.groupBy("place", "first", "second").applyInArrow(_compared(rows, percent, miss), "a long, b long")
    # Only whole components are joined from here on, so few links are left.
    for end in ("a", "b"):
        rest = rest.join(found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    rest = rest.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected_components(rest, f"{folder}/components").toDF("component", "joined")

    rooted = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select("digest", "doc_id", F.coalesce("component", "id").alias("component"))
    rooted = rooted.join(joined, "component", "left").select("digest", "doc_id", F.coalesce("joined", "component").alias("component"))
    names = rooted.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    least = rooted.join(names, "component").select("digest", "component_id")
    return profiles.join(least, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree by 85% or more."""
    return near_duplicates(spark.read.parquet(table_path(base, "documents")), width=3, percent=85)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, so repeated and null ids are no exception.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), scratch_dir(docs.sparkSession, "numbered-rows"))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
