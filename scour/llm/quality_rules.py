"""Quality filter learned as a decision list.

Rules are conjunctions of thresholds on text statistics, for example
``symbols_per_word > 0.31 and mean_word <= 9.2``. They are found by sequential
covering: a rule grows by the condition that separates best, is pruned on labelled rows
held back from growing, and what it covers is taken out before the next rule. The list
becomes one conditional expression, so that applying it costs a projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.columns import let, text_words, total
from scour.llm.storage import stored

REPEAT_WINDOW = 8
# Labelled rows that the rules are learned from, about; a hash picks them if there are more.
TRAINING_ROWS = 100_000
THRESHOLDS = 31  # tried per statistic
STATISTICS = ["symbols_per_word", "capitals", "marks_per_word", "mean_word", "repeated", "repeated_lines", "stutter"]


def _repeated_words(words: Column) -> Column:
    """How many words lie in word windows that occur twice or more in the text."""

    def spread(windows: Column) -> Column:
        # equal windows stand side by side after sorting by hash
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(by_hash, lambda s: F.filter(s, lambda e, k: F.coalesce(
            (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]), F.get(s, k - 1)["h"] == e["h"],
            F.get(s, k + 1)["h"] == e["h"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda e: e["i"]))
        return let(places, lambda p: total(F.transform(p, lambda x, k: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(REPEAT_WINDOW))).cast("long"))))

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (REPEAT_WINDOW - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, REPEAT_WINDOW)))
        return F.when(F.size(hashes) <= REPEAT_WINDOW, F.lit(0).cast("long")).otherwise(let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(spread(w))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the
    statistics named in STATISTICS, all from ``text`` (null: no words).

    Columns of these names in the input are replaced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    drop = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    counts = let(text_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False)))).alias("n_stutter")))
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *STATISTICS)
    counted = docs.withColumns({
        "__words": counts, "__lines": line_counts, "word_chars": drop(r"[ \t-\r]+"), "n_symbols": drop(r"[^#*$%&|<>]+"),
        "__capitals": drop(r"[^A-ZÀ-ÖØ-Þ]+"), "__marks": drop(r"[^!?]+")})
    words, lines = F.greatest(F.col("__words.n_words"), F.lit(1)), F.greatest(F.col("__lines.n_lines"), F.lit(1))
    return counted.withColumns({
        "n_words": F.col("__words.n_words"), "n_repeat_words": F.col("__words.n_repeat_words"),
        "n_dup_lines": F.col("__lines.n_dup_lines"),
        "symbols_per_word": F.col("n_symbols") / words, "marks_per_word": F.col("__marks") / words,
        "capitals": F.col("__capitals") / F.greatest("word_chars", F.lit(1)), "mean_word": F.col("word_chars") / words,
        "repeated": F.col("__words.n_repeat_words") / words, "repeated_lines": F.col("__lines.n_dup_lines") / lines,
        "stutter": F.col("__words.n_stutter") / words,
    }).drop("__words", "__lines", "__capitals", "__marks")


def base_failed() -> Column:
    """Fewer than 20 words, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


def _all(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, int, int]:
    """The condition with the highest information gain for finding bad rows, with the bad
    and good rows that it covers."""
    level = lambda name: F.size(F.filter(F.array(*map(F.lit, thresholds[name])), lambda t: F.col(name) > t))
    cells = rows.select("bad", F.explode(F.array(*[F.struct(F.lit(n).alias("statistic"), level(n).alias("level"))
                                                   for n in thresholds])).alias("c"))
    found = cells.groupBy("c.statistic", "c.level").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect()
    some = [r for r in found if r[0] == next(iter(thresholds))]
    bad, good = sum(r[2] for r in some), sum(r[3] for r in some)
    best = (1e-9, None, bad, good)
    share = lambda b, g: math.log2((b + 1e-9) / (b + g + 1e-9))
    for name, cuts in thresholds.items():
        for k, cut in enumerate(cuts):  # level k + 1 and higher lie above cut k
            b = sum(r[2] for r in found if r[0] == name and r[1] > k)
            g = sum(r[3] for r in found if r[0] == name and r[1] > k)
            for above, b_in, g_in in ((True, b, g), (False, bad - b, good - g)):
                if b_in:
                    gain = b_in * (share(b_in, g_in) - share(bad, good))
                    best = max(best, (gain, Condition(name, above, cut), b_in, g_in), key=lambda x: x[0])
    return best[1:]


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, least_bad: int = 5,
                precision: float = 0.97) -> list[list[Condition]]:
    """Learn rules for rejecting texts from rows with STATISTICS and ``bad`` (1 or 0).

    A third of the rows, by hash of their statistics, is held back for pruning. A rule is
    accepted if on those rows at least ``precision`` of what it covers is bad, and if it
    covers ``least_bad`` bad rows in all. Without bad rows there are no rules."""
    labelled = labelled.select("bad", *STATISTICS, (F.pmod(F.xxhash64(*STATISTICS), F.lit(3)) == 0).alias("held_back"))
    labelled = stored(labelled, "quality_training")
    cuts = labelled.agg(*[F.percentile_approx(n, [(k + 1) / (THRESHOLDS + 1) for k in range(THRESHOLDS)], 1000).alias(n)
                          for n in STATISTICS]).first()
    # halfway between values that occur, so that rules keep a distance from both sides
    thresholds = {n: [(a + b) / 2 for a, b in pairwise(sorted(set(cuts[n] or [])))] for n in STATISTICS}
    thresholds = {n: t for n, t in thresholds.items() if t}
    rules: list[list[Condition]] = []
    rest = labelled
    while len(rules) < max_rules and thresholds:
        rule: list[Condition] = []
        growing = rest.where("not held_back")
        while len(rule) < max_conditions:
            condition, bad, good = _best_condition(growing, thresholds)
            if condition is None:
                break
            rule.append(condition)
            growing = growing.where(condition.column())
            if not good:
                break
        if not rule:
            break
        # prune: the shortest beginning of the rule that is precise enough on the rows held back
        ends = range(1, len(rule) + 1)
        covered = rest.agg(*[F.sum(F.when(_all(rule[:k]) & F.col("held_back") & (F.col("bad") == b), 1).otherwise(0))
                             for k in ends for b in (1, 0)],
                           *[F.sum(F.when(_all(rule[:k]), F.col("bad")).otherwise(0)) for k in ends]).first()
        good_ends = [k for k in ends if covered[2 * k - 2] >= precision * (covered[2 * k - 2] + covered[2 * k - 1])
                     and covered[2 * k - 2] and covered[2 * len(rule) + k - 1] >= least_bad]
        if not good_ends:
            break
        rules.append(rule[:good_ends[0]])
        rest = rest.where(~_all(rules[-1]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The name of the first rule that rejects a row, null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_all(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def learn_from_labels(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[list[Condition]]:
    """Rules from the texts that ``labels`` (doc_id, quality 0 or 1) names. A document
    labelled both ways counts as good; null labels are left out. With more labels than
    ``training_rows``, a hash of the doc_id picks about so many."""
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (1 - F.max("quality")).cast("int").alias("bad"))
    share = -(-labels.count() // training_rows) or 1
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    texts = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    return learn_rules(text_statistics(texts).where(~base_failed()))


def judge_quality(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add the text statistics, base_failed, failed_rule and kept to every row."""
    judged = text_statistics(docs.drop("base_failed", "failed_rule", "kept"))
    return judged.withColumns({"base_failed": base_failed(), "failed_rule": verdict(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
