"""Quality rules learned from labelled documents, applied as one SQL expression.

Statistics of each text and the learned rules are plain column expressions. A
rule joins up to three threshold conditions. Rules are learned one after the
other: each grows, condition by condition, on two thirds of the documents that
no rule covers yet, and loses those last conditions that do not hold up on the
other third. Every step needs only counts by feature and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quai.sources.tables import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
#: Labelled documents that rules are learned from, at most.
LABELLED_DOCUMENTS = 20_000
#: Words in the windows whose repetition is counted.
WINDOW = 3
#: Thresholds tried for each feature.
THRESHOLDS = 24
MOST_CONDITIONS = 3
MOST_RULES = 12
#: Share of low-quality documents among those a rule rejects, at least.
LEAST_PRECISION = 0.95
#: Labelled documents that a rule covers, at least.
LEAST_COVERED = 5

FEATURES = {
    "mean_word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capitals_per_word": "n_capitals / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "words_per_line": "n_words / n_lines",
}


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in windows found at least twice in the text.

    Window hashes are sorted together with their places, so equal windows are
    neighbours: the places of those that have an equal neighbour are the repeats.
    """
    def places(words: Column) -> Column:
        size = F.size(words)
        bits = F.length(F.bin(size))
        keys = bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.slice(F.transform(
            h, lambda x, i: F.call_function("shiftleft", F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW))), bits)
            .bitwiseOR(i.cast("long"))), 1, size - (WINDOW - 1)))
        window = lambda x: F.call_function("shiftrightunsigned", x, bits)
        return bound(F.sort_array(keys), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(window(x) == window(F.get(s, i + 1)), F.lit(False))
                     | F.coalesce(window(x) == window(F.get(s, i - 1)), F.lit(False))),
            lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    return bound(words, lambda w: F.when(F.size(w) > WINDOW, bound(places(w), covered)).otherwise(F.lit(0).cast("long")))


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over each whole text, beside the columns to keep; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counts = bound(F.filter(F.split(text, SPACE + "+"), lambda w: w != ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    by_line = bound(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    counted = F.struct(
        counts.alias("words"), by_line.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"))
    # The generator keeps the optimiser from copying the counts into later filters.
    return docs.select(*keep, F.explode_outer(F.array(counted)).alias("_counted")).select(
        *keep, "_counted.words.*", "_counted.lines.*", "_counted.n_symbols", "_counted.n_capitals")


def base_failed() -> Column:
    """The fixed rule: under 50 words, or over half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


def holds(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out &= condition.column()
    return out


def learn_rules(docs: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Ordered rules that reject documents, from labels (doc_id, quality 0 or 1).

    Learns from up to LABELLED_DOCUMENTS labels, drawn by hash. Documents that the
    fixed rule rejects and rows with a null label teach nothing. Without examples
    of both kinds there are no rules.
    """
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(LABELLED_DOCUMENTS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = cut_lineage(text_statistics(labelled, ["doc_id", "quality"]).where(~base_failed())
                       .withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(3))))
    shares = [i / (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)]
    names = list(FEATURES)
    # Half of the thresholds come from each class, so that rare values of either are told apart.
    found = rows.groupBy("quality").agg(*(
        F.percentile_approx(F.expr(FEATURES[n]), shares, 1000).alias(n) for n in names)).collect()
    cuts = {n: sorted({float(t) for r in found for t in r[n] or []}) for n in names}
    if not any(r["quality"] == 0 for r in found) or len(found) < 2:
        return []

    def bin_of(name: str) -> Column:
        reached = F.filter(F.array(*map(F.lit, cuts[name])), lambda t: t <= F.expr(FEATURES[name]))
        return F.struct(F.lit(name).alias("feature"), F.size(reached).alias("bin"))

    binned = rows.select("*", F.array(*map(bin_of, names)).alias("_bins"))
    left, rules = binned, []
    while len(rules) < MOST_RULES:
        rule = _pruned(_grown(left.where("_part > 0"), cuts), left.where("_part = 0"))
        if not rule:
            break
        bad, good = _covered(left, [rule])[0]
        if bad < LEAST_COVERED or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append(rule)
        left = left.where(~holds(rule))
    return rules


def _grown(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    """Add the condition of most information gain until only low quality is covered."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        counts = (rows.where(holds(rule)).select("quality", F.explode("_bins").alias("b"))
                  .groupBy("b.feature", "b.bin").agg(F.count_if(F.col("quality") == 0).alias("bad"),
                                                     F.count_if(F.col("quality") != 0).alias("good")).collect())
        total = [sum(r[k] for r in counts if r["feature"] == next(iter(cuts))) for k in ("bad", "good")]
        if not total[0] or not total[1]:
            break
        before, best = math.log2(total[0] / sum(total)), (0.0, None)
        for name, thresholds in cuts.items():
            for i, threshold in enumerate(thresholds, 1):
                for above in (True, False):
                    bad, good = (sum(r[k] for r in counts if r["feature"] == name and (r["bin"] >= i) == above)
                                 for k in ("bad", "good"))
                    gain = bad * (math.log2(bad / (bad + good)) - before) if bad else 0.0
                    best = max(best, (gain, Condition(name, above, threshold)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _pruned(rule: list[Condition], rows: DataFrame) -> list[Condition]:
    """The first conditions that best tell low from good quality on rows the rule was not grown on."""
    if not rule:
        return rule
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    worth = [(bad - good) / (bad + good) if bad + good else -1.0 for bad, good in _covered(rows, starts)]
    return starts[worth.index(max(worth))]


def _covered(rows: DataFrame, rules: list[list[Condition]]) -> list[tuple[int, int]]:
    """Low- and good-quality rows that each rule covers."""
    sums = rows.agg(*(F.count_if(holds(r) & F.expr(f"quality {op} 0")).alias(f"{i}{op}")
                      for i, r in enumerate(rules) for op in ("=", "!="))).first()
    return [(sums[2 * i], sums[2 * i + 1]) for i in range(len(rules))]


def rejection(rules: list[list[Condition]]) -> Column:
    """The decision list: the first rule that rejects a document, as text; null if none does."""
    out = F.when(base_failed(), F.lit("too short or repetitive"))
    for rule in rules:
        out = out.when(holds(rule), F.lit(" and ".join(map(str, rule))))
    return out


def judged(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Statistics of every document, with ``base_failed``, ``kept`` and the ``reason`` of a rejection.

    Learns from ``labels`` and applies the rules to all documents; the columns in
    ``keep`` stay. Null and empty texts fail the fixed rule. A null doc_id has no
    label and is judged like any other row; repeated rows are judged alike; an
    empty table stays empty.
    """
    rules = learn_rules(docs, labels)
    return (text_statistics(docs, keep).withColumn("base_failed", base_failed())
            .withColumn("reason", rejection(rules)).withColumn("kept", F.col("reason").isNull()))
