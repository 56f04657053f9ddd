"""Station export files: staging as text and quote-aware CSV parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One CSV field: a quoted field with doubled inner quotes, or an unquoted
# run without separator or quote. Possessive quantifiers keep the regex
# engine linear on multi-kilobyte polygon fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^;"]*+)'
#: Number of fields of a station export line.
WIDTH = 28


def stage_station_files(station_text: DataFrame, target: str, lines_per_part: int | None = None) -> None:
    """Write each source file's lines, in order, as text under ``target``.

    By default each source becomes one file, ``target/file_name=<name>/part-*.txt``,
    written by one task. With ``lines_per_part``, a source is cut into
    ordered parts of that many lines, ``target/file_name=<name>/part=<k>/``,
    written by as many tasks, so one huge source does not land on one task.
    Dynamic partition overwrite replaces only what is being staged, so a
    re-run gives the same files rather than a second copy.
    """
    rows = station_text.select("file_name", "line_no", "line")
    keys = ["file_name"]
    if lines_per_part:
        rows = rows.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
        keys.append("part")
    (rows.repartition(*keys).sortWithinPartitions(*keys, "line_no")
     .select(*keys, F.col("line").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).text(target))


def read_staged_files(spark: SparkSession, target: str) -> DataFrame:
    """Read staged station files back as (file_name, line_no, line), with exact positions.

    Each file (or part) is read whole; the text writer ends every line with
    a newline, so the last split piece is empty. Positions of a parted
    source continue across its parts in order.
    """
    parted = "part" in spark.read.text(target).columns
    # An explicit schema keeps names like '007' as text (inference would make them numbers).
    schema = "value string, file_name string" + (", part bigint" if parted else "")
    files = spark.read.schema(schema).text(target, wholetext=True)
    part = F.col("part") if parted else F.lit(0).cast("long")
    pieces = files.select("file_name", part.alias("_part"), F.split("value", "\n", -1).alias("_l"))
    pieces = pieces.withColumn("_l", F.slice("_l", 1, F.size("_l") - 1))
    before = F.coalesce(F.sum(F.size("_l")).over(
        Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offset = pieces.withColumn("_offset", before)
    return offset.select("file_name", "_offset", F.posexplode("_l").alias("_i", "line")).select(
        "file_name", (F.col("_offset") + F.col("_i")).cast("bigint").alias("line_no"), "line")


def read_text_files(spark: SparkSession, uri: str) -> DataFrame:
    """Scan text files (any Hadoop URI or glob) as (file_name, line_no, line), one row per line.

    Large files are read in blocks by several tasks. Row ids count up within a
    block, and the sizes of the blocks before it give the number of its first
    line. A final line terminator does not make an extra empty line.
    """
    lines = spark.read.text(uri, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", "\r$", "").alias("line"))
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_start", F.coalesce(F.sum("_lines").over(before), F.lit(0))).drop("_lines")
    return lines.join(starts, ["file_name", "_block"]).select(
        "file_name", (F.col("_start") + F.col("_id") - F.col("_first")).alias("line_no"), "line")


def csv_fields(line: Column, width: int = WIDTH) -> Column:
    """Quote-aware split of a ';' line into exactly ``width`` fields, or NULL.

    Enclosing quotes are removed and doubled quotes unescaped. A line that
    does not consist of exactly ``width`` well-formed fields gives NULL.
    """
    full = f"^{_FIELD}(?:;{_FIELD}){{{width - 1}}}$"
    # Each field is matched with the separator before it, so no match is
    # empty and an empty first field is not skipped.
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(f";({_FIELD})"), 1)
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))
    return F.when(line.rlike(full), unquoted)


def is_number(c: Column) -> Column:
    return c.try_cast("double").isNotNull()
