"""Selection of documents that resemble target text, by importance resampling.

Two generative models give the probability of hashed words and word pairs: one
of target documents, one of all documents. A document's importance weight is
the ratio of its probabilities under the two. Adding Gumbel noise to the log
weights and taking the largest sums draws documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quai.llm.words import WORDS_AND_MARKS, portions, runs, split_words, utf8
from quai.sources.tables import cut_lineage

#: Classes of word and word-pair hashes.
BUCKETS = 1 << 16
#: Target documents that the target model is learned from, at most.
TARGET_DOCUMENTS = 20_000
#: Weight of the overall model in the target model, as a number of words.
PRIOR_WORDS = BUCKETS
#: Rows among which the last place of the selection is found exactly.
CLOSE = 10_000


def features(texts) -> Iterator[np.ndarray]:
    """Buckets of the words and word pairs of each text; runs of punctuation are words."""
    for part in portions(texts):
        words = split_words(utf8(part, lower=True), WORDS_AND_MARKS)
        single, pairs = (h >> np.uint64(48) for h in (words.hashes, runs(words.hashes, 2)))
        for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            yield np.concatenate((single[start:stop], pairs[start : max(stop - 1, start)])).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Target and overall counts of each bucket, from columns text and target."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for target, found in zip(batch["target"], features(batch["text"])):
                n = np.bincount(found, minlength=BUCKETS) if len(found) > BUCKETS // 8 else None
                for row in (0, 1) if target else (1,):
                    if n is None:
                        np.add.at(totals[row], found, 1)
                    else:
                        totals[row] += n
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "target": totals[0], "every": totals[1]})

    sums = (docs.select("text", "target").mapInPandas(count, "bucket int, target long, every long")
            .groupBy("bucket").agg(F.sum("target"), F.sum("every")).collect())
    out = np.zeros((2, BUCKETS))
    for bucket, target, every in sums:
        out[:, bucket] = target, every
    return out


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability in target text over that in all text."""
    every = (counts[1] + 1) / (counts[1] + 1).sum()
    target = (counts[0] + PRIOR_WORDS * every) / (counts[0].sum() + PRIOR_WORDS)
    return np.log(target / every)


def largest(scored: DataFrame, column: str, count: int) -> Column:
    """Condition for the ``count`` rows with the largest values; ties with the last one are in."""
    if count <= 0:
        return F.lit(False)
    low, high, n = scored.agg(F.min(column), F.max(column), F.count(column)).first()
    if count >= n:
        return F.lit(True)
    above = 0  # rows over the range that is still searched
    while low < high:
        inside = scored.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        bins = inside.groupBy(F.floor((F.col(column) - low) / step).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin"))
        for r in bins.collect():
            if above + r["n"] >= count:
                break
            above += r["n"]
        low, high = r["low"], r["high"]
        if r["n"] <= CLOSE:
            last = scored.where(F.col(column).between(low, high)).select(column).orderBy(F.desc(column)).collect()
            low = high = last[count - above - 1][0]
    return F.col(column) >= low


def resampled(docs: DataFrame, targets: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the documents, as rows (doc_id, log_weight, score).

    ``targets`` holds the doc_id of target documents; up to TARGET_DOCUMENTS of
    them, drawn by hash, teach the target model. All texts count for the overall
    model and all are weighed. Null and empty texts have log weight 0. Noise comes
    from doc_id and seed, so repeated rows are drawn together, as are null ids, and
    ties with the last row drawn are all kept. An empty table gives an empty result.
    """
    teachers = (targets.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
                .orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(TARGET_DOCUMENTS).withColumn("target", F.lit(True)))
    marked = docs.select("doc_id", "text").join(F.broadcast(teachers), "doc_id", "left").withColumn(
        "target", F.coalesce("target", F.lit(False)))
    ratios = log_ratios(bucket_counts(marked))

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[f].sum()) for f in features(texts)], dtype="float64")

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("noise")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = cut_lineage(docs.select("doc_id", log_weight("text").alias("log_weight"))
                         .withColumn("score", F.col("log_weight") - F.log(-F.log(uniform))))
    return scored.where(largest(scored, "score", int(share * scored.count())))
