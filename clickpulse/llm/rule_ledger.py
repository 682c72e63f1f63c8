"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule; a policy is a set of rules, so a new version of it, or
the effect of leaving a rule out, needs no second look at the texts. All of it
are built-in expressions.

A null or empty text has no words and fails ``few_words``. Rows are judged each
for itself, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

# What fails a document, given its measurements. A rule's place in this list is its bit; add new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 30 * m["n_words"],
    "capitals": lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    # The same for texts in any script: those without spaces between words have few and long "words", but many letters.
    "little_text": lambda m: (m["n_words"] < 50) & (m["n_letters"] < 200),
    "odd_words": lambda m: (m["word_chars"] < 2 * m["n_words"]) | ((m["word_chars"] > 20 * m["n_words"]) & (2 * m["n_caseless"] < m["n_letters"])),
}

# Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "capitals", "repeated_lines", "word_length"),
    "any_script": ("little_text", "repeated_words", "symbols", "capitals", "repeated_lines", "odd_words"),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur at least twice."""
    windows = F.when(F.size(words) > 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))

    def places(sorted_windows: Column) -> Column:
        def again(window: Column, at: Column) -> Column:
            near = [F.get(sorted_windows, at + step)["h"] for step in (-1, 1)]
            return F.coalesce(near[0] == window["h"], F.lit(False)) | F.coalesce(near[1] == window["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(sorted_windows, again), lambda w: w["i"]))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(_let(F.array_sort(windows), places), start, lambda seen, i: F.struct(
        (seen["words"] + i + 3 - F.greatest(i, seen["end"])).alias("words"), (i + 3).alias("end")))
    return F.coalesce(covered["words"], F.lit(0))


def _count(text: Column, chars: str) -> Column:
    """How many characters of the text are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def measurements(text: Column) -> Column:
    """All that the rules need to know of a text, as one struct."""
    text = F.coalesce(text, F.lit(""))
    solid = F.translate(text, BLANKS, "")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    by_word = _let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    return F.transform(F.array(F.struct(by_word.alias("w"), by_line.alias("l"))), lambda x: F.struct(
        x["w"]["n"].cast("bigint").alias("n_words"),
        F.length(solid).cast("bigint").alias("word_chars"),
        _count(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        x["l"]["again"].cast("bigint").alias("n_dup_lines"),
        x["w"]["repeated"].cast("bigint").alias("n_repeat_words"),
        x["l"]["n"].cast("bigint").alias("n_lines"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("bigint").alias("n_capitals"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("bigint").alias("n_letters"),
        F.length(F.regexp_replace(text, r"\P{Lo}+", "")).cast("bigint").alias("n_caseless")))[0]


MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_caseless")


def judged(text: Column) -> Column:
    """The measurements of a text and ``failed``, one bit per rule that it fails, as one struct."""

    def judge(m: Column) -> Column:
        bits = [F.when(fails(m), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
        failed = reduce(lambda a, b: a.bitwiseOR(b), bits).cast("bigint")
        return F.struct(*[m[name].alias(name) for name in MEASURED], failed.alias("failed"))

    return _let(measurements(text), judge)


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed``."""
    return documents.select(F.col(id_column), judged(F.col(text_column)).alias("judged")).select(id_column, "judged.*")


def accepted(documents: DataFrame, policy: str, text_column: str = "text") -> DataFrame:
    """The documents that pass all rules of the policy, with all their columns."""
    return documents.where(passes(judged(F.col(text_column))["failed"], policy))


def passes(failed: Column, policy: str) -> Column:
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: the documents that fail it, and those that only it rejects.

    The ledger is first reduced to one row per combination of failed rules.
    """
    mask = rule_mask(POLICIES[policy])
    combined = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).alias("bit")) for r in POLICIES[policy]])
    each = combined.select("failed", "n", F.explode(rules).alias("r")).select("failed", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"))
