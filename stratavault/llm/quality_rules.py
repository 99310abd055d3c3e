"""Quality rules whose thresholds keep the risk of rejecting good documents below a limit.

Each rule rejects documents whose value lies above a cutoff. On labelled good documents the exact binomial distribution
tells how likely so few rejections would be if the true rate of false rejections were above the limit. All rules of a
language are tested together, along one fixed path from loose to strict cutoffs. The first step that can't be proven ends
the path of its rule, so the steps before it need no share of the error level (fixed-sequence testing), and a language
needs few labels. With the chosen confidence the rules of every language keep the limit at once.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratavault.llm.tables import saved

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Rules by name: the value that should not be large, as SQL over the measures, and the cutoffs tried, as many for each.
RULES = {
    "symbols": ("n_symbols / n_words", [0.02 * 1.25 ** i for i in range(20)]),
    "repeated_lines": ("n_dup_lines / n_words", [0.002 * 1.35 ** i for i in range(20)]),
    "repeated_words": ("n_repeat_words / n_words", [0.015 * i for i in range(1, 21)]),
    "long_words": ("word_chars / n_words", [6 + 0.5 * i for i in range(20)]),
}


def measured(docs: DataFrame) -> DataFrame:
    """Measures of whole texts: doc_id, ``stratum`` (the language, "" for NULL) and five counts. See ``judged``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"), lines.alias("lines"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE)).alias("words"))
    n = F.size("words")
    # Runs of words are compared by a 64-bit hash of their words.
    runs = F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    rows = rows.select(
        "doc_id", "stratum", "word_chars", "n_symbols", n.cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, runs).alias("runs"))
    return rows.withColumn("n_repeat_words", _repeated_words(F.col("runs"))).drop("runs")


def _repeated_words(runs: Column) -> Column:
    """Words covered by runs that occur twice or more.

    Sorted by hash and place, equal runs are neighbours. One fold keeps the places of runs like their neighbour, a second
    one over the sorted places adds what each covers beyond the one before. Texts without repeats skip both.
    """
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(placed, F.slice(placed, 2, 2 ** 31 - 2), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    places = F.array_sort(F.array_distinct(F.flatten(F.array_compact(pairs))))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(places, start, lambda s, i: F.struct(i.alias("last"), (s.n + F.least(i - s.last, F.lit(WINDOW))).alias("n")),
                          lambda s: s.n)
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(F.lit(0).cast("long"))


def _at_most(found: Column, n: Column, rate: float) -> Column:
    """Exact probability of ``found`` or fewer rejections among ``n`` when each has probability ``rate``."""
    start = F.struct((n * math.log1p(-rate)).alias("log"), F.lit(0.0).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), found), start, lambda s, i: F.struct(
        (s.log + F.log((n - i + F.lit(1e-300)) / (i + 1)) + math.log(rate / (1 - rate))).alias("log"),
        (s.sum + F.exp(s.log)).alias("sum")), lambda s: s.sum)
    return F.when(found >= n * rate, F.lit(1.0)).otherwise(total)


def _strictest_steps(kinds: Column, n: Column, steps: int, most_rejected: float, error: float) -> Column:
    """For each rule the number of its strictest proven cutoff, or ``steps`` without any, as an array.

    ``kinds`` lists the kinds of good documents: ``passed``, with how many of a rule's ``steps`` cutoffs lie below the
    value, and ``count``, the number of such documents. ``n`` is the number of all.

    The rules take turns, each going one cutoff further. A step fails if it isn't proven or if its rule alone rejects more
    than an equal part of the limit. That rule stays where it is and the others go on, so a rule that doesn't suit a
    language neither holds up the rest nor uses up what they may reject. What follows depends on which step failed. Each of
    these branches has its own share of the error level: with ``t`` steps in all there are at most ``t ** k / k!`` branches
    after ``k`` failures, and at 0.9 / (10 t) ** k each their shares add up to less than 1.
    """
    rules = range(len(RULES))

    def rejected(test) -> Column:
        return F.aggregate(kinds, F.lit(0).cast("long"), lambda total, k: total + F.when(test(k.passed), k["count"]).otherwise(0))

    def turn(state: Column, t: Column) -> Column:
        tried = [F.when(t.rule == r, t.step).otherwise(F.get(state.at, F.lit(r))) for r in rules]
        alone = rejected(lambda passed: F.get(passed, t.rule) > t.step)
        together = rejected(lambda passed: reduce(or_, (F.get(passed, F.lit(r)) > tried[r] for r in rules)))
        proven = (alone * len(rules) <= n * most_rejected) & (_at_most(together, n, most_rejected) <= state.level)
        # An array of one, so that the answer is found once for all fields.
        after = F.get(F.transform(F.array(proven), lambda yes: F.struct(
            F.when(yes, F.array(*tried)).otherwise(state.at).alias("at"),
            F.when(yes, state.ended).otherwise(F.array_append(state.ended, t.rule)).alias("ended"),
            F.when(yes, state.level).otherwise(state.level / (10 * steps * len(rules))).alias("level"))), F.lit(0))
        return F.when(F.array_contains(state.ended, t.rule), state).otherwise(after)

    turns = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(i).alias("step")) for i in range(steps - 1, -1, -1) for r in rules])
    start = F.struct(F.array(*[F.lit(steps) for _ in rules]).alias("at"), F.array().cast("array<int>").alias("ended"),
                     F.lit(0.9 * error).alias("level"))
    return F.aggregate(turns, start, turn, lambda state: state.at)


def risk_controlled_cutoffs(good: DataFrame, most_rejected: float, error: float) -> DataFrame:
    """For each stratum a column per rule with the strictest cutoff proven to reject few enough of ``good``.

    ``good`` holds measures of documents known to be good. All rules of a stratum together reject at most the share
    ``most_rejected`` of such documents, with probability 1 - ``error`` over all strata. A rule without a proven cutoff has
    NULL. A stratum needs ``log(error / strata) / log(1 - most_rejected)`` good documents or a few more for any cutoff;
    those that could prove nothing even on their own take no share of the error.
    """
    passed = [sum(((F.expr(f"double({value})") > c).cast("int") for c in cutoffs), F.lit(0)).alias(name)
              for name, (value, cutoffs) in RULES.items()]
    kinds = good.where("n_words > 0").select("stratum", *passed).groupBy("stratum", *RULES).count()
    strata = saved(kinds.groupBy("stratum").agg(
        F.collect_list(F.struct(F.array(*RULES).alias("passed"), "count")).alias("kinds"), F.sum("count").alias("n")), "good_kinds")
    able = strata.where(F.col("n") >= math.log(error) / math.log1p(-most_rejected))
    steps = len(next(iter(RULES.values()))[1])
    at = _strictest_steps(F.col("kinds"), F.col("n"), steps, most_rejected, error / max(1, able.count()))
    return saved(able.select("stratum", at.alias("at")), "cutoffs").select("stratum", *(
        F.get(F.array(*map(F.lit, cutoffs)), F.get("at", F.lit(r))).alias(name) for r, (name, (_, cutoffs)) in enumerate(RULES.items())))


def judged(docs: DataFrame, labels: DataFrame, most_rejected: float = 0.02, error: float = 0.05, fewest_words: int = 20,
           most_repeated: int = 30) -> DataFrame:
    """Measure all documents and decide which to keep.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id`` and ``quality`` (1: good); other columns
    are ignored. Per input row: ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in runs of eight that occur twice or more),
    ``base_failed`` (fewer than ``fewest_words``, or over ``most_repeated`` percent repeated words) and ``kept``, false
    where that failed or a rule's cutoff for the document's language is exceeded. NULL and empty texts have no words and
    fail. NULL languages are a stratum of their own. Repeated rows count once each; NULL ids have no label.
    """
    rows = saved(measured(docs).withColumn(
        "base_failed", F.expr(f"n_words < {fewest_words} or 100 * n_repeat_words > {most_repeated} * n_words")), "measures")
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    limits = risk_controlled_cutoffs(rows.where("not base_failed").join(good, "doc_id", "left_semi"), most_rejected, error)
    exceeded = F.lit(False)
    for name, (value, _) in RULES.items():
        exceeded = exceeded | F.coalesce(F.expr(f"double({value})") > F.col(name), F.lit(False))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(~exceeded)
    return rows.join(limits, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
