"""Secret scan: known credential patterns, and strings that follow the formats inferred from them.

The patterns find passwords and tokens that are assigned to a name, access keys and
long hexadecimal strings.  Their values serve as labelled credentials: for each kind a
probabilistic automaton is inferred from up to ``examples`` of them.  Every other run of
16 or more credential characters with a digit is then scored.  It is reported as
``format`` if some automaton finds it as likely as nearly all its own credentials, and more
likely than the automaton of such runs in general does.

Positions are code points with an exclusive end.  A null text is empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.automata import Automaton
from ledgerlake.llm.scratch import scratch_dir, stored
from ledgerlake.sources.tables import table_path

KINDS = ("assign", "access", "hex", "format")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_SPAN = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("value", pa.string())])


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind's place in KINDS, end, credential)`` of the patterns' matches, in order."""
    found, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        found = [(m.start(), 0, m.end(), m[1]) for m in re.finditer(ASSIGN, text, re.ASCII) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in re.finditer(ACCESS, text)]
    return sorted(found + [(m.start(), 2, m.end(), m[0]) for m in re.finditer(HEX, text)])


def _candidates(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Other runs of credential characters, as spans of the last kind."""
    runs = [(m.start(), 3, m.end(), m[0]) for m in re.finditer(CANDIDATE, text) if re.search("[0-9]", m[0])]
    if known and runs:
        ends, k, latest = [], 0, 0
        for run in runs:
            while k < len(known) and known[k][0] < run[2]:
                latest, k = max(latest, known[k][2]), k + 1
            if latest <= run[0]:
                ends.append(run)
        runs = ends
    return runs


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(_SPAN)
    for batch in batches:
        known, others = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans = known_spans(text)
            for column, rows in ((known, spans), (others, _candidates(text, spans))):
                column.append([dict(zip(("start", "rank", "end", "value"), s)) for s in rows])
        yield pa.record_batch([batch.column(0), pa.array(known, kind), pa.array(others, kind)], names=["doc_id", "known", "others"])


def learnt(found: DataFrame, examples: int, lost: float, least: int, longest: int) -> tuple[list[tuple[Automaton, float]], Automaton | None]:
    """An automaton and its least score for each kind of credential, and one for candidates in general (None without examples)."""
    def drawn(column: str, rank: int) -> list[str]:
        values = found.select(F.explode(column).alias("s")).where((F.col("s.rank") == rank) & (F.length("s.value") <= longest)).select("s.value").distinct()
        return [r[0] for r in values.orderBy(F.xxhash64("value"), "value").limit(examples).collect()]

    formats = []
    for rank in range(3):
        values = drawn("known", rank)
        if len(values) >= least:
            first = Automaton(values[::2])
            scores = sorted(first.score(v) for v in values[1::2])
            formats.append((first, scores[int(lost * len(scores))]))
    others = drawn("others", 3)
    return formats, Automaton(others) if others else None


def credentials(docs: DataFrame, examples: int = 1000, lost: float = 0.02, least: int = 20, longest: int = 200) -> DataFrame:
    """``(doc_id, spans)`` for ``docs(doc_id, text)``: an array of ``(start, rank, end, kind)`` in order of start, then kind.

    Automata are fitted on up to ``examples`` distinct values of each kind, none longer than ``longest``
    characters, and only where a kind has ``least`` of them; candidates of any length are scored.
    If no candidate is short enough to learn from, the kinds' automata decide alone.
    """
    schema = "array<struct<start: long, rank: int, end: long, value: string>>"
    found = stored(docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, known {schema}, others {schema}"), scratch_dir(docs.sparkSession, "secrets"))
    formats, general = learnt(found, examples, lost, least, longest)

    @F.udf("array<boolean>")
    def follows(values):
        return [any((s := a.score(v)) >= least and (general is None or s > general.score(v)) for a, least in formats) for v in values]

    scored = found.withColumn("likely", follows(F.expr("transform(others, x -> x.value)")))
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    return scored.select("doc_id", F.expr(f"""transform(
        array_sort(concat(known, filter(others, (x, i) -> likely[i]))),
        x -> named_struct('start', x.start, 'rank', x.rank, 'end', x.end, 'kind', element_at(array({kinds}), x.rank + 1)))""").alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """For each document the number of known credentials of each kind, a digest of their places, and all places."""
    found = credentials(spark.read.parquet(table_path(base, "documents")))
    places = "array_join(transform({}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"
    return found.select(
        "doc_id", *[F.expr(f"CAST(size(filter(spans, x -> x.rank = {k})) AS BIGINT)").alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(F.expr(places.format("filter(spans, x -> x.rank < 3)")).cast("binary"), 256).alias("base_sha256"), F.expr(places.format("spans")).alias("spans"))
