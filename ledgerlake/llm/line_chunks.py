"""Remove passages of whole lines that repeat anywhere in the corpus.

1. A span is a run of lines that holds ``least_words`` words or more and would hold
   fewer without its first or its last line.  Each line that has enough words after
   it begins a span, and each that has enough before it ends one, so the spans of a
   long passage cover all of it, however short its lines are.
2. Spans with equal texts (by 128 bits of SHA-256) are repeats of their first
   occurrence (by document id, then line), unless they overlap it.
3. Every line of a repeat is removed, and so are the lines without words around it,
   as far as the first occurrence has the same ones.

Null texts stay null and take no part.  Rows that are equal in id and text are one
document; other rows that share an id are separate ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import scratch_dir, stored
from ledgerlake.sources.tables import table_path

_WORDS = r"regexp_count({}, '[^\\x20\\x09-\\x0D]+')"
_KEY = ["doc_id", "digest"]


def _spans(docs: DataFrame, least_words: int) -> DataFrame:
    """One row for each span: its first and last line, the lines without words on both sides and a digest of its text."""
    w = least_words
    lines = docs.where("text IS NOT NULL").select(*_KEY, F.split("text", "\n", -1).alias("lines"))
    # A line needn't count for more words than a span must have.
    lines = lines.withColumn("words", F.expr(f"transform(lines, x -> least({_WORDS.format('x')}, {w}))"))
    lines = lines.withColumn("worded", F.expr("filter(sequence(0, size(lines) - 1), i -> words[i] > 0)"))
    # For each word, the place of its line in ``worded``
    lines = lines.withColumn("at", F.expr("flatten(transform(worded, (i, k) -> array_repeat(k, words[i])))"))
    spans = lines.select(*_KEY, "lines", "worded", F.expr(f"""if(size(at) < {w}, array(), array_distinct(transform(
        filter(sequence(0, greatest(size(at) - {w}, 0)), p -> p = 0 OR at[p - 1] < at[p] OR p + {w} = size(at) OR at[p + {w - 1}] < at[p + {w}]),
        p -> shiftleft(CAST(at[p] AS BIGINT), 32) + at[p + {w - 1}])))""").alias("spans"))
    spans = spans.select(*_KEY, "lines", F.expr("""transform(transform(spans, x -> named_struct('a', CAST(shiftright(x, 32) AS INT), 'b', CAST(x & 4294967295 AS INT))), x -> named_struct(
        'start', worded[x.a], 'end', worded[x.b], 'previous', coalesce(get(worded, x.a - 1), -1), 'next', coalesce(get(worded, x.b + 1), size(lines))))""").alias("spans"))
    return spans.select(*_KEY, F.expr("""inline(transform(spans, x -> named_struct('start', x.start, 'end', x.end,
        'ahead', slice(lines, x.previous + 2, x.start - x.previous - 1), 'behind', slice(lines, x.end + 2, x.next - x.end - 1),
        'span', unhex(left(sha2(array_join(slice(lines, x.start + 1, x.end - x.start + 1), '\n'), 256), 32)))))"""))


def _agreeing(a: str, b: str, sign: str) -> str:
    """SQL for the number of equal elements of two arrays from the front, or with sign '-' from the back."""
    least = f"least(size({a}), size({b}))"
    differs = f"filter(sequence(1, {least}), i -> element_at({a}, {sign}i) <> element_at({b}, {sign}i))"
    return f"if({least} > 0, coalesce(get({differs}, 0) - 1, {least}), 0)"


def without_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_lines`` and ``n_removed`` (lines)."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").where("doc_id IS NOT NULL")
    spans = stored(_spans(keyed, least_words), scratch_dir(docs.sparkSession, "line-spans"))
    place = F.struct(*_KEY, "start", "end", "ahead", "behind")
    repeated = spans.groupBy("span").agg(F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1").drop("times")
    repeats = spans.join(repeated, "span").where("doc_id <> first.doc_id OR digest <> first.digest OR start > first.end")
    gone = repeats.select(*_KEY, F.expr(
        f"sequence(start - {_agreeing('ahead', 'first.ahead', '-')}, end + {_agreeing('behind', 'first.behind', '')})").alias("lines"))
    gone = gone.groupBy(*_KEY).agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("gone")).select(
        F.col("doc_id").alias("gone_id"), F.col("digest").alias("gone_digest"), "gone")

    own = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", F.xxhash64("text").alias("digest"))
    joined = own.join(gone, (F.col("doc_id") == F.col("gone_id")) & (F.col("digest") == F.col("gone_digest")), "left")
    lines = "split(document.text, '\\n', -1)"
    text = F.expr(f"if(gone IS NULL, document.text, array_join(filter({lines}, (x, i) -> NOT array_contains(gone, i)), '\\n'))")
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.expr(f"size({lines})"), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed")
    ).withColumn("n_lines", F.greatest("n_lines", F.lit(0)))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages of 50 words or more that an earlier document holds."""
    return without_repeated_passages(spark.read.parquet(table_path(base, "documents")).select("doc_id", "text"))
