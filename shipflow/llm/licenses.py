"""Licence notices in texts, found by comparing passages with templates.

A passage and a template are the sets of their pairs of successive words; their likeness is
the Dice coefficient of the two sets. Passages are the lines of a text, its paragraphs, and
the windows of a template's length that begin with a word pair of it, so notices that are
wrapped over lines or stand inside a longer line are found too. A text meets only templates
of which it has enough word pairs for any passage to be alike. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.license_texts import NOTICES

LIKENESS = 0.8


def _words(text: str) -> str:
    return rf"array_remove(split(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), '')"


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _pairs(words: str, word: str = "") -> str:
    """A hash of every two successive words."""
    n = f"greatest(size({words}) - 1, 0)"
    return f"zip_with(slice({words}, 1, {n}), slice({words}, 2, {n}), (a, b) -> xxhash64(a{word}, b{word}))"


def _likeness(start: str, end: str) -> str:
    """Likeness of the words from ``start`` up to ``end`` to the template."""
    return _let("part", f"slice(pairs, {start} + 1, greatest({end} - {start} - 1, 0))",
                "2.0D * size(array_intersect(part, t.pairs)) / (size(array_distinct(part)) + size(t.pairs))")


def _spans(begins: str) -> str:
    """Start and end of the runs of words that begin at each word k for which ``begins`` holds, and at the first."""
    return _let("starts", f"filter(sequence(0, size(words) - 1), k -> k = 0 or {begins})",
                "zip_with(starts, concat(slice(starts, 2, size(starts)), array(size(words))), (a, b) -> struct(a AS start, b AS end))")


def _notices(likeness: float) -> str:
    """Lines and likeness of each passage of ``text`` that is like the template ``t``."""
    reach = f"cast(ceil(t.n_words * {(2 - likeness) / likeness!r}D) AS int)"
    windows = "transform(hits, h -> struct(h AS start, least(h + t.n_words, size(words)) AS end))"
    spans = f"concat({_spans('words[k].line > words[k - 1].line')}, {_spans('words[k].line > words[k - 1].line + 1')}, {windows})"
    alike = (f"array_sort(filter(transform({spans}, s -> struct(-{_likeness('s.start', 's.end')} AS less, s.start AS start, s.end AS end)), "
             f"s -> s.less <= -{likeness!r}D))")
    # Of overlapping passages the one most like the template stays.
    apart = _let("alike", alike, "aggregate(alike, slice(alike, 1, 0), (kept, s) -> "
                 "if(exists(kept, k -> k.start < s.end and s.start < k.end), kept, concat(kept, array(s))))")
    # Its ends then move to the word pairs of the template between which it is most alike.
    end = (f"array_min(transform(filter(hits, h -> h >= s.start and h < s.start + {reach}), "
           f"h -> struct(-{_likeness('s.start', '(h + 2)')} AS less, h + 2 AS end))).end")
    start = (f"array_min(transform(filter(hits, h -> h <= end - 2 and h >= end - {reach}), "
             f"h -> struct(-{_likeness('h', 'end')} AS less, -h AS back)))")
    lines = "array_distinct(transform(slice(words, 1 - first.back, end + first.back), w -> w.line))"
    fitted = f"transform({apart}, s -> {_let('end', end, _let('first', start, f'struct({lines} AS lines, first.less AS less)'))})"
    hits = "filter(sequence(0, size(pairs) - 1), p -> array_contains(t.pairs, pairs[p]))"
    words = f"flatten(transform(split(text, '\\n'), (l, i) -> transform({_words('l')}, w -> struct(i AS line, w AS word))))"
    return _let("words", words, _let("pairs", _pairs("words", ".word"), _let("hits", hits, fitted)))


def license_notices(spark: SparkSession, documents: DataFrame, likeness: float = LIKENESS,
                    notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Lines that carry a licence notice or a part of one: doc_id, line (from 0), license and likeness.

    Each line gets the template that a passage on it resembles most, the first by name of
    several. Null and empty texts have none. A repeated row reports its lines once.
    """
    # A passage alike has at least this share of the template's pairs. The margin takes up rounding.
    share = likeness / (2 - likeness)
    pairs = f"array_distinct({_pairs('ws')})"
    template = _let("ws", _words("x.notice"), _let("ps", pairs, (
        f"struct(x.license AS license, size(ws) AS n_words, ps AS pairs, ceil(size(ps) * {share!r}D - 1e-9D) AS least)")))
    templates = spark.createDataFrame([(list(notices),)], "notices array<struct<license string, notice string>>").selectExpr(
        f"filter(transform(notices, x -> {template}), t -> size(t.pairs) > 0) AS templates").selectExpr(
        "templates", "array_distinct(flatten(templates.pairs)) AS known")
    # The templates are a fixed short list, so they can be sent to every task.
    present = f"array_intersect({_let('ws', _words('text'), _pairs('ws'))}, known)"
    fitting = _let("present", present, "filter(templates, t -> size(array_intersect(t.pairs, present)) >= t.least)")
    # An outer explode, as Spark would compute the array of an inner one twice to leave out empty ones.
    met = documents.select("doc_id", "text").where("text is not null").crossJoin(F.broadcast(templates)).selectExpr(
        "doc_id", "text", f"explode_outer({fitting}) AS t").where("t is not null")
    found = met.selectExpr("doc_id", "t.license AS license", f"explode_outer({_notices(likeness)}) AS notice").where("notice is not null")
    best = found.selectExpr("doc_id", "license", "notice.less AS less", "explode(notice.lines) AS line").groupBy("doc_id", "line").agg(
        F.min(F.struct("less", "license")).alias("best"))
    return best.select("doc_id", "line", "best.license", (-F.col("best.less")).alias("likeness"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
