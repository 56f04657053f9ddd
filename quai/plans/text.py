"""Text analytics over the titles and messages of current disruptions."""

from __future__ import annotations

import re

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quai.functions.text import strip_tags
from quai.functions.unicode import fold_accents, fold_text, nfc
from quai.operators.feed import current_versions, disruption_occurrences
from quai.sources.tables import FEED_PAGES, cut_lineage, read_table

#: Default search term of the text search.
DEFAULT_TERM = "ascenseurs"
#: Last characters of the ids held out from training the effect classifier.
HELD_OUT_SUFFIXES = ("0", "1", "2")


def _current(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Current version of every disruption with the given fields (copies of landings do not matter)."""
    return current_versions(disruption_occurrences(read_table(spark, root, FEED_PAGES), distinct=False), fields)


def title_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies over current titles: NFC, runs of Unicode letters, lower case."""
    titles = _current(spark, root, "title").select("id", nfc(F.col("title")).alias("t"))
    words = titles.select("id", F.explode(F.regexp_extract_all("t", F.lit(r"\p{L}+"), 0)).alias("w"))
    return words.groupBy(F.lower("w").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("disruptions"))


def disruption_text_search(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Current disruptions whose title or message mentions ``term``, ignoring case, accents and markup."""
    q = fold_text(re.sub("<[^>]*>", "", term))
    cur = _current(spark, root, "effect", "title", "texts")
    joined = F.array_join(F.transform(F.coalesce("texts", F.array()), lambda t: strip_tags(t)), "\u0001")
    hits = cur.select("id", "updated_at", "effect", "title", fold_accents(joined).alias("_f"))
    return hits.where(F.col("_f").contains(q)).select("id", "updated_at", "effect", "title")


def _word_sets(titles: DataFrame) -> DataFrame:
    """Distinct lower-cased runs of letters or digits, sorted, per id."""
    words = F.transform(F.regexp_extract_all(F.coalesce("title", F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0),
                        lambda w: F.lower(w))
    return titles.select("id", F.array_sort(F.array_distinct(words)).alias("words"))


def similar_disruption_titles(spark: SparkSession, root: str, threshold: float = 0.8,
                              min_words: int = 3, salt_size: int = 256) -> DataFrame:
    """Pairs of disruptions whose title word sets have Jaccard similarity >= ``threshold``.

    Exact all-pairs similarity join by prefix filtering: ids with identical
    word sets are grouped, each distinct set keeps only the rarest
    ``|s| - ceil(t * |s|) + 1`` of its words, and two sets can reach the
    threshold only if their prefixes share a word. From the place of that word,
    only the words after it can be common too: pairs with too few of them are left
    out before their words are compared. Prefix rows carry their set's words, so
    candidates are verified inside the join and only true pairs travel further: no
    pair is missed and none is wrong.
    """
    sets = _word_sets(_current(spark, root, "title")).where(F.size("words") >= min_words)
    groups = cut_lineage(sets.groupBy("words").agg(F.collect_list("id").alias("ids"))
                         .select(F.monotonically_increasing_id().alias("set_id"), "words", "ids",
                                 F.size("words").alias("n")))
    freq = groups.select(F.explode("words").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("df"))
    tokens = groups.select("set_id", "n", "words", F.explode("words").alias("w")).join(freq, "w")
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1
    ranked = tokens.withColumn("_r", F.row_number().over(Window.partitionBy("set_id").orderBy("df", "w")))
    prefixes = ranked.where(F.col("_r") <= prefix_len).select(
        "set_id", "n", "words", "w", (F.col("n") - F.col("_r") + 1).alias("left"))
    # A word in many prefixes would put a quadratic candidate list on one
    # key: split it into buckets of about ``salt_size`` sets, replicating the
    # other side per bucket, so each candidate pair still meets exactly once.
    buckets = prefixes.groupBy("w").agg(F.ceil(F.count(F.lit(1)) / F.lit(salt_size)).alias("_k"))
    salted = prefixes.join(buckets, "w")
    a = salted.select(F.col("set_id").alias("sa"), F.col("n").alias("na"), F.col("words").alias("wa"), "w",
                      F.col("left").alias("la"),
                      F.pmod(F.col("set_id"), F.col("_k")).alias("_salt"))
    b = salted.select(F.col("set_id").alias("sb"), F.col("n").alias("nb"), F.col("words").alias("wb"), "w",
                      F.col("left").alias("lb"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("_salt"))
    # Similar sets have t / (1 + t) of all their words in common. At the first word that
    # both share this many must be left; a pair that meets at a later one too is found here already.
    enough = F.least("la", "lb") * (1 + threshold) >= (F.col("na") + F.col("nb")) * threshold - 1e-6
    common = F.size(F.array_intersect("wa", "wb"))
    jac = common / (F.col("na") + F.col("nb") - common)
    pairs = (a.join(b, ["w", "_salt"]).where((F.col("sa") < F.col("sb")) & (F.col("nb") >= F.col("na") * threshold)
                                  & (F.col("na") >= F.col("nb") * threshold) & enough)
             .select("sa", "sb", jac.alias("jaccard")).where(F.col("jaccard") >= threshold).distinct())
    ids = groups.select("set_id", "ids")
    across = (pairs.join(ids.toDF("sa", "ida"), "sa").join(ids.toDF("sb", "idb"), "sb")
              .select(F.explode("ida").alias("x"), "idb", "jaccard")
              .select("x", F.explode("idb").alias("y"), "jaccard"))
    within = groups.select(F.explode("ids").alias("x"), "ids").select(
        "x", F.explode("ids").alias("y"), F.lit(1.0).alias("jaccard")).where(F.col("x") < F.col("y"))
    both = across.unionByName(within)
    return both.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root, "effect", "severity_null", "title")
    held = F.substring(F.col("id"), -1, 1).isin(*HELD_OUT_SUFFIXES)
    return cur.select("id", F.when(~F.col("severity_null"), F.col("effect")).alias("effect"),
                      F.coalesce("title", F.lit("")).alias("title"), held.alias("held_out"))


def effect_classifier_model(train: DataFrame):
    """Fit title -> effect: word tokens, hashed term frequencies, IDF, multinomial logistic regression.

    Returns the fitted label indexer and the fitted feature/classifier
    pipeline; the latter scores rows without needing a label.
    """
    indexer = StringIndexer(inputCol="effect", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern=r"[\p{L}\p{Nd}]+", gaps=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=10, regParam=1e-3, family="multinomial"),
    ])
    return indexer, pipeline.fit(indexer.transform(train))


def effect_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Label every current disruption with an effect predicted from its title.

    Trains only on labelled ids that are not held out (last character of
    the id not 0, 1 or 2); scores every current id.
    """
    data = _labelled(spark, root).cache()
    train = data.where(~F.col("held_out") & F.col("effect").isNotNull())
    indexer, model = effect_classifier_model(train)
    scored = model.transform(data)
    named = IndexToString(inputCol="prediction", outputCol="predicted_effect",
                          labels=list(indexer.labelsArray[0])).transform(scored)
    return named.select("id", "effect", "predicted_effect", "held_out")


def held_out_accuracy(predictions: DataFrame) -> float:
    """Share of labelled held-out ids whose predicted effect equals the label."""
    h = predictions.where(F.col("held_out") & F.col("effect").isNotNull())
    return h.agg(F.avg((F.col("effect") == F.col("predicted_effect")).cast("double"))).first()[0]
