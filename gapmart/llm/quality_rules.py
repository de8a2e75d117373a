"""Rule-based quality filter as a short-circuit cascade of native expressions.

Every rule rejects a text by counts taken from it.  The cascade tests one rule
after the other and stops at the first that rejects, so cheap rules that reject
much should come first: :func:`order_rules` times each rule on a bounded sample
and orders them by rejections per second.  The order changes the cost, never
the verdict.  All expressions are built-in Spark functions of the whole text.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]"
_GAP = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of five words which occurs twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(found) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)]))

    def starts(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, k: (x["h"] == F.get(o, k - 1)["h"]) | (x["h"] == F.get(o, k + 1)["h"])),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.get(at, k + 1) - p))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # Most texts repeat nothing, which a set of the hashes shows without sorting.
    return F.when(F.size(found) <= WINDOW, 0).otherwise(_let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(starts(hashes), covered))))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(_WORD))
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _removed(text: Column, pattern: str) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, ""))


#: Each count as an expression of the text, complete in itself.
COUNTS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)),
    "word_chars": lambda text: F.length(F.array_join(words(text), "")),
    "n_symbols": lambda text: _removed(text, _SYMBOLS),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": lambda text: _let(words(text), _repeated_words),
    "n_capitals": lambda text: _removed(text, "[A-Z]+"),
}

Count = Callable[[str], Column]
#: Each rule says when it rejects, given a function from a count's name to its column.
RULES: dict[str, Callable[[Count], Column]] = {
    "few_words": lambda c: c("n_words") < 10,
    "repeated_words": lambda c: 100 * c("n_repeat_words") > 20 * c("n_words"),
    "symbols": lambda c: 10 * c("n_symbols") > 3 * c("n_words"),
    "capitals": lambda c: 2 * c("n_capitals") > c("word_chars"),
    "repeated_lines": lambda c: c("n_dup_lines") * 10 > c("n_words"),
}
BASE = ("few_words", "repeated_words")


def of_text(text: Column) -> Count:
    return lambda name: COUNTS[name](text)


def order_rules(docs: DataFrame, rules: tuple[str, ...] = tuple(RULES), sample_rows: int = 1000) -> list[str]:
    """Rule names by rejections per second on at most ``sample_rows`` rows."""
    # head() reads only as many partitions as it needs, where limit() asks each of them.
    rows = docs.select(F.col("text").cast("string")).head(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, "text string").coalesce(1)
    worth = {}
    for name in rules:
        began = time.perf_counter()
        rejected = sample.where(RULES[name](of_text(F.col("text")))).count()
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def rejected_by(ordered: list[str], count: Count) -> Column:
    """The first rule that rejects, or null; later rules are not evaluated."""
    cascade = F
    for name in ordered:
        cascade = cascade.when(RULES[name](count), F.lit(name))
    return cascade


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` no rule rejects, all columns unchanged.

    A null text has no words and is rejected; an empty table stays empty.
    """
    return docs.where(rejected_by(order_rules(docs), of_text(F.col("text"))).isNull())


def quality_counts(docs: DataFrame) -> DataFrame:
    """Counts and verdicts of every document, repeated rows included.

    ``base_failed`` covers the rules in ``BASE``, ``kept`` all of them.  A null
    text counts as one without words.
    """
    found = docs.select("doc_id", "text", words(F.col("text")).alias("words"))
    direct = {"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
              "n_repeat_words": _repeated_words(F.col("words"))}
    counted = found.select("doc_id", *[(direct.get(n) if n in direct else c(F.col("text"))).cast("long").alias(n)
                                       for n, c in COUNTS.items()])
    ordered = order_rules(docs, tuple(r for r in RULES if r not in BASE))
    base = RULES[BASE[0]](F.col) | RULES[BASE[1]](F.col)
    return counted.select("*", base.alias("base_failed")).select(
        "*", (~F.col("base_failed") & rejected_by(ordered, F.col).isNull()).alias("kept"))
