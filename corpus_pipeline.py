"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables) and returns the documents it lets pass, in
their own columns; the last returns the packed pieces. ``run`` writes every
stage's result as a table in the shared checkpoint folder, so a lost executor
never sends the job back past the last finished stage.

All stages accept empty tables, nulls in any column and further columns of any
name, which pass unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quai.llm.jobs import vocabulary
from quai.llm.languages import UNDETERMINED, profiles, with_language
from quai.llm.near_duplicates import near_duplicates
from quai.llm.packing import pack
from quai.llm.quality import judged
from quai.llm.repeats import without_repeats
from quai.sources.tables import cut_lineage, read_table, scratch_path

#: Cosine with the nearest language under which a text is in none of them.
LEAST_LIKENESS = 0.25

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apart_from_others(stage: Stage) -> Stage:
    """Let a stage see only the columns it may know; all others wait in one column of their own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        known = ("doc_id", "text", "lang", "source", "n_chars")
        others = [c for c in docs.columns if c not in known]
        if not others:
            return stage(spark, docs, tables)
        packed = docs.select(*(c for c in docs.columns if c in known), F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others"))
        return stage(spark, packed, tables).select("*", "_others.*").select(*(F.col(f"`{c}`") for c in docs.columns))

    return run


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text; rows whose id and text stand alone are not moved."""
    keyed = docs.withColumn("_row", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    repeated = cut_lineage(keyed.groupBy("_row").count().where("count > 1").select("_row"))
    if repeated.isEmpty():
        return docs
    once = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["doc_id", "text"])
    return keyed.join(repeated, "_row", "left_anti").unionByName(once).drop("_row")


@apart_from_others
def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or that a learned quality rule rejects.

    A document without text goes. Equal texts are judged alike.
    """
    return judged(docs, read_table(spark, tables, "labels"), docs.columns).where("kept").select(docs.columns)


@apart_from_others
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are not in one of the corpus's languages, such as those without a letter."""
    named = with_language(docs, profiles(docs))
    return named.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LIKENESS)).select(docs.columns)


@apart_from_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and repeated rows once.

    Documents without an id are compared with none, except for equal texts.
    """
    docs = without_repeated_rows(docs)
    return docs.join(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


@apart_from_others
def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out passages that a document with a smaller id already holds."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed pieces."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
