"""Quality rules for texts as a short-circuit cascade of built-in expressions.

Each rule rejects texts of one bad kind. Before the run, every rule is timed on a
sample and its share of rejections counted; the rules then run in order of rejections
per second, and a text that one rule rejects is not shown to the next. The order
changes the cost, never the verdict.

A word is a run of characters other than ASCII white space. A null or empty text has
no words and fails. Every input row gives one output row.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for the texts that the rule turns down; it reads the columns of :func:`measure`."""

    name: str
    rejects: Callable[[], Column]


def _share(part: Column, whole: Column, percent: int) -> Column:
    return part * 100 > whole * percent


def _left(pattern: str) -> Column:
    """Characters that stay once all matches are removed."""
    return F.char_length(F.regexp_replace("body", pattern, ""))


def _forms(window: int) -> Column:
    """Different words in each run of ``window`` words, summed, so that a text's length does not matter."""
    runs = F.sequence(F.lit(0), F.floor((F.greatest(F.size("words"), F.lit(1)) - 1) / window).cast("int"))
    return F.aggregate(runs, F.lit(0), lambda total, k: total + F.size(F.array_distinct(F.slice("words", k * window + 1, window))))


RULES = (
    Rule("symbols", lambda: _share(F.col("n_symbols"), F.col("n_words"), 20)),
    Rule("repeated lines", lambda: _share(F.col("n_dup_lines"), F.size(F.split("body", "\n")), 50)),
    Rule("long words", lambda: F.col("word_chars") > F.col("n_words") * 25),
    Rule("capitals", lambda: _share(_left(r"[^\p{Lu}]+"), _left(r"[^\p{L}]+"), 60)),
    Rule("no letters", lambda: _share(F.col("word_chars") - _left(r"[^\p{L}]+"), F.col("word_chars"), 60)),
    Rule("few word forms", lambda: (F.col("n_words") >= 50) & _share(F.col("n_words"), _forms(100), 1200)),
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The input row as struct ``row`` with ``body``, ``words`` and the counts the rules read.

    ``word_chars``: characters in words. ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words in
    five-word windows that occur twice or more in the text, the first occurrence included.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    stripped = F.btrim("body", F.lit(SPACE))
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, f"[{SPACE}]+"))
    lines = F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    rows = rows.select("row", "body", words.alias("words"), lines.alias("lines"))
    rows = rows.select(
        "row",
        "body",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("one"),
    )
    rows = rows.withColumn("two", _joined("one", "one", 1)).withColumn("four", _joined("two", "two", 2))
    repeats = F.when(_all_differ("four", 4), F.lit(0)).otherwise(_repeated_words(_first(_joined("four", "one", 4), WINDOW)))
    return rows.withColumn("n_repeat_words", repeats.cast("long")).drop("one", "two", "four")


def _joined(left: str, right: str, by: int) -> Column:
    """Hashes of longer word windows: each window of ``left`` with the window of ``right`` that starts ``by`` words later."""
    later = F.slice(right, by + 1, F.greatest(F.size(right) - by, F.lit(0)))
    return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))


def _first(windows: str | Column, words: int) -> Column:
    """The windows that lie wholly in the text."""
    return F.slice(windows, 1, F.greatest(F.size("words") - words + 1, F.lit(0)))


def _all_differ(windows: str, words: int) -> Column:
    return F.size(F.array_distinct(_first(windows, words))) == F.greatest(F.size("words") - words + 1, F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words covered by repeated windows: equal windows are neighbours once sorted; their spans are then merged."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    return F.aggregate(
        F.array(placed),
        F.lit(0),
        lambda _, s: F.aggregate(
            F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda x, i: (F.get(s, i - 1)["w"] == x["w"]) & (i > 0) | F.coalesce(F.get(s, i + 1)["w"] == x["w"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
            F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + WINDOW).alias("upto"), (a["n"] + i + WINDOW - F.greatest(a["upto"], i)).alias("n")),
            lambda a: a["n"],
        ),
    )


def base_failed() -> Column:
    """Texts of under ten words, and texts in which over a fifth of the words repeat."""
    return (F.col("n_words") < 10) | _share(F.col("n_repeat_words"), F.col("n_words"), 20)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", rows: int = 1000) -> list[Rule]:
    """Rules by rejections per second on a sample of about ``rows`` texts, best first; as given for an empty sample."""
    share = min(1.0, rows / max(1, docs.count()))
    sample = measure(docs.select(text).sample(share, seed=11), text).persist()
    try:
        total = sample.count()
        if total == 0:
            return list(rules)
        rated = []
        for place, rule in enumerate(rules):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(F.coalesce(rule.rejects(), F.lit(False)))).first()[0]
            rated.append((-rejected / (time.perf_counter() - began), place, rule))
        return [rule for _, _, rule in sorted(rated, key=lambda r: r[:2])]
    finally:
        sample.unpersist()


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """:func:`measure` with ``base_failed`` and ``kept``, the verdict of the ordered cascade."""
    measured = measure(docs, text).withColumn("base_failed", base_failed())
    verdict = F.when(F.col("base_failed"), F.lit(False))
    for rule in order_rules(docs, rules, text):
        verdict = verdict.when(rule.rejects(), F.lit(False))
    return measured.withColumn("kept", verdict.otherwise(F.lit(True)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    # A filter on a plain column would move below the counts and have them computed once more for every use.
    judged = judge(docs).withColumn("place", F.monotonically_increasing_id())
    return judged.where("kept and place >= 0").select("row.*")
