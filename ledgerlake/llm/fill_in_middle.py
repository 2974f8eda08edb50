"""Fill-in-the-middle training texts: cut each text in three and move the middle to the end.

Both cuts are ranks of units: code points, or whatever a pattern matches.  An indexable
skip list finds them.  Its lowest lane links every 32nd unit, each lane above skips 32
links of the lane below, and every link carries how many units and how many code points
it passes.  The descent adds up these widths and matches single units only within the
last link, so a long text is neither cut into a list of units nor scanned for each cut.

Null texts count as empty, and empty texts stay as they are.  Repeated rows are cut alike;
a null id draws like an empty one.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import table_path

SPAN = 32
MARKERS = ("<P>", "<S>", "<M>")


class SkipList:
    """The units of a text; ``unit`` is a pattern that matches some characters at every place of it."""

    def __init__(self, text: str, unit: str = "(?s:.)") -> None:
        self.text, self.unit = text, re.compile(unit)
        widths = np.fromiter((m.end() - m.start() for m in re.finditer(f"(?:{unit}){{1,{SPAN}}}+", text)), dtype=np.int64)
        if widths.sum() != len(text):
            raise ValueError(f"{unit!r} doesn't match at every place of the text")
        lane = np.column_stack((np.full(len(widths), SPAN), widths))
        if len(lane):
            lane[-1, 0] = sum(1 for _ in self.unit.finditer(text, len(text) - int(lane[-1, 1])))
        self.lanes = [lane]  # of links (units, code points), the lowest lane first
        while len(self.lanes[-1]) > SPAN:
            self.lanes.append(np.add.reduceat(self.lanes[-1], np.arange(0, len(self.lanes[-1]), SPAN)))
        self.units = int(self.lanes[-1][:, 0].sum())

    def offset(self, rank: int) -> int:
        """How many code points the first ``rank`` units take."""
        at = units = points = 0
        for lane in reversed(self.lanes):
            at *= SPAN
            while at < len(lane) and units + lane[at, 0] <= rank:
                units, points, at = units + int(lane[at, 0]), points + int(lane[at, 1]), at + 1
        return next((m.end() for m in islice(self.unit.finditer(self.text, points), rank - units - 1, None)), points) if rank > units else points


def _cuts(unit: str):
    @F.pandas_udf("units long, first long, second long")
    def cuts(texts, one, other):
        import pandas as pd

        rows = []
        for text, a, b in zip(texts, one, other):
            units = SkipList(text, unit)
            a, b = sorted((a % (units.units + 1), b % (units.units + 1)))
            rows.append((units.units, units.offset(a), units.offset(b)))
        return pd.DataFrame(rows, columns=["units", "first", "second"])

    return cuts


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output`` of this ``form``."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def fill_in_middle(docs: DataFrame, seed: int = 1, cut: int = 90, suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS, unit: str = "(?s:.)") -> DataFrame:
    """``docs(doc_id, text)`` with ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of 100 texts about ``cut`` are cut, and of these ``suffix_first`` begin with the suffix
    (form ``spm``), the others with the prefix (``psm``).  The rest is ``plain``, as are empty
    texts and texts that hold a marker; their lengths of parts are null.  Draws depend on
    ``seed`` and the id alone.  Each marker must begin with a character that it doesn't repeat.
    Columns of ``docs`` with one of the new names are replaced.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, other, whole, order = (F.conv(F.substring(drawn, k, 8), 16, 10).cast("long") for k in (1, 9, 17, 25))
    text, (prefix, suffix, middle) = F.coalesce("text", F.lit("")), map(F.lit, markers)
    held = F.contains(text, prefix) | F.contains(text, suffix) | F.contains(text, middle)
    rows = docs.select(*[c for c in docs.columns if c not in ("n", "form", "prefix_chars", "middle_chars", "output")], _cuts(unit)(text, one, other).alias("_cuts"))
    first, second = F.col("_cuts.first"), F.col("_cuts.second")
    begin, inner, rest = F.substr(text, F.lit(1), first), F.substr(text, first + 1, second - first), F.substr(text, second + 1)
    rows = rows.withColumn("form", F.when((text == "") | held | (whole % 100 >= cut), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm"))
    plain = F.col("form") == "plain"
    return rows.withColumns({
        "n": F.col("_cuts.units"),
        "prefix_chars": F.when(~plain, first),
        "middle_chars": F.when(~plain, second - first),
        "output": F.when(plain, text).when(F.col("form") == "psm", F.concat(prefix, begin, suffix, rest, middle, inner)).otherwise(F.concat(suffix, rest, prefix, begin, middle, inner)),
    }).drop("_cuts")


def middle_last_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's cuts, with digests of its training text and of the text restored from it."""
    cut = fill_in_middle(spark.read.parquet(table_path(base, "documents")).select("doc_id", "text"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
