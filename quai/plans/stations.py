"""Queries over the station export (``station_text``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quai.functions.json import with_parsed
from quai.functions.text import field, sha256_hex
from quai.functions.unicode import name_key, nfc
from quai.operators.ranking import rank_desc, top_k_threshold
from quai.operators.stations import (
    LINE_CODE, LINE_REF_NUMBER, MODE, POINT, STATION_FIELDS, STATION_ID, STATION_NAME, STATION_WIDTH,
    ZONE_ID, ZONE_NAME, count_by_line, data_lines, first_place_points, header_of,
    line_ref_of, require_fields, require_nonempty, with_fields, with_point, zones_by_line,
)
from quai.sources.station_files import WIDTH, csv_fields, is_number, read_staged_files, stage_station_files
from quai.sources.tables import STATION_TEXT, cut_lineage, read_table, scratch_path

#: Default base URL of the per-line traffic endpoint.
DEFAULT_LINE_REPORTS_BASE = "https://feed.transit-lys.invalid/v2/line_reports"


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATION_TEXT)


def station_zones_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Per line code: number of station lines and their sorted zone ids.

    The station analytics run: header removed by value, naive split, line
    code (field 14) and zone (field 7) as they stand. Fails on a data line
    with fewer than 15 fields and on an export without data lines.
    """
    d = require_nonempty(require_fields(data_lines(_stations(spark, root)), 15, "station_zones_by_line"),
                         "station_zones_by_line")
    d = with_fields(d, line_id=LINE_CODE, zone_id=ZONE_ID)
    return zones_by_line(d, ["line_id"]).select("line_id", "n_stations", "zone_ids")


def station_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Station lines per line code only: the count half of the station analytics."""
    d = require_fields(data_lines(_stations(spark, root)), 15, "station_line_counts")
    return count_by_line(with_fields(d, line_id=LINE_CODE), ["line_id"])


def station_summary_by_mode_key(spark: SparkSession, root: str) -> DataFrame:
    """The station analytics keyed by (line code, mode), so modes sharing a code stay apart.

    Lines of exactly 15 fields end before the mode; theirs is NULL, a key of its own.
    """
    d = require_fields(data_lines(_stations(spark, root)), 15, "station_summary_by_mode_key")
    d = with_fields(d, line_id=LINE_CODE, mode=MODE, zone_id=ZONE_ID)
    return zones_by_line(d, ["line_id", "mode"]).select("line_id", "mode", "n_stations", "zone_ids")


def _distinct_nonempty(c: str):
    return F.count_distinct(F.when(F.col(c) != "", F.col(c)))


def distinct_stations_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Per line code: rows, distinct stations, distinct zones and the modes seen."""
    d = data_lines(_stations(spark, root)).where(F.col("n_fields") >= 16)
    d = with_fields(d, line_id=LINE_CODE, station=STATION_ID, zone=ZONE_ID, mode=MODE)
    return d.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_nonempty("station").alias("stations"),
        _distinct_nonempty("zone").alias("zones"),
        F.sort_array(F.collect_set("mode")).alias("modes"),
    )


def mode_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per transport mode: line codes, station rows, stations and zones."""
    d = data_lines(_stations(spark, root)).where(F.col("n_fields") >= 16)
    d = with_fields(d, line_id=LINE_CODE, station=STATION_ID, zone=ZONE_ID, mode=MODE)
    return d.groupBy("mode").agg(
        F.count_distinct("line_id").alias("line_codes"),
        F.count(F.lit(1)).alias("rows"),
        _distinct_nonempty("station").alias("stations"),
        _distinct_nonempty("zone").alias("zones"),
    )


def _zoned_lines(spark: SparkSession, root: str) -> DataFrame:
    d = data_lines(_stations(spark, root)).where(F.col("n_fields") >= 15)
    d = with_fields(d, line_id=LINE_CODE, zone_id=ZONE_ID, zone_name=ZONE_NAME)
    return d.where(F.col("zone_id") != "")


def lines_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: the line codes serving it, their number and the zone's rows.

    Pre-aggregated to distinct (zone, line) pairs before the list is built,
    so a zone's list has one entry per line code, not per station line.
    """
    pairs = (_zoned_lines(spark, root).groupBy("zone_id", "line_id")
             .agg(F.count(F.lit(1)).alias("_rows")))
    return pairs.groupBy("zone_id").agg(
        F.sort_array(F.collect_list("line_id")).alias("line_ids"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_rows").alias("rows"),
    )


def top_transfer_hubs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The zones served by the most line codes, ties at the last place kept."""
    pairs = (_zoned_lines(spark, root).groupBy("zone_id", "line_id")
             .agg(F.min("zone_name").alias("_name")))
    zones = cut_lineage(pairs.groupBy("zone_id").agg(
        F.coalesce(F.min("_name"), F.lit("")).alias("zone_name"),
        F.count(F.lit(1)).alias("n_lines")))
    cut = zones.where(F.col("n_lines") >= top_k_threshold(zones, "n_lines", k))
    return rank_desc(cut, "n_lines").select("zone_id", "zone_name", "n_lines", "rnk")


def duplicate_station_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines occurring more than once, by SHA-256 of their text."""
    d = data_lines(_stations(spark, root))
    d = d.select("file_name", "line_no", sha256_hex(F.col("line")).alias("line_sha256"),
                 F.when(F.col("n_fields") >= 15, field("fields", LINE_CODE)).alias("line_id"))
    g = d.groupBy("line_sha256").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("file_name", "line_no")).alias("_first"),
        F.any_value("line_id").alias("line_id"),
    ).where(F.col("copies") >= 2)
    return g.select("line_sha256", "copies", F.col("_first.file_name").alias("first_file"),
                    F.col("_first.line_no").alias("first_line_no"), "line_id")


def _quality_lines(spark: SparkSession, root: str) -> DataFrame:
    st = _stations(spark, root)
    h = header_of(st)
    return st.select("file_name", "line_no", "line", (F.col("line") == h).alias("is_header"),
                     F.size(F.split("line", ";", -1)).alias("n_fields"),
                     F.get(F.split("line", ";", -1), LINE_CODE).alias("line_id"),
                     F.get(F.split("line", ";", -1), ZONE_ID).alias("zone_id"))


def station_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: header check, header copies, data lines and their defects."""
    q = _quality_lines(spark, root)
    data = ~F.col("is_header")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return q.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.bool_or((F.col("line_no") == 0) & F.col("is_header")), F.lit(False)).alias("header_ok"),
        n((F.col("line_no") > 0) & F.col("is_header")).alias("header_copies"),
        n(data).alias("data_lines"),
        n(data & (F.col("n_fields") < 15)).alias("short"),
        n(data & (F.col("n_fields") != STATION_WIDTH)).alias("bad_width"),
        n(data & (F.col("n_fields") >= 15) & (F.col("line_id") == "")).alias("empty_line_id"),
        n(data & (F.col("n_fields") >= 8) & (F.col("zone_id") == "")).alias("empty_zone"),
    )


def station_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose naive field count is not 28, to be set aside."""
    q = _quality_lines(spark, root)
    return q.where(~F.col("is_header") & (F.col("n_fields") != STATION_WIDTH)).select(
        "file_name", "line_no", "n_fields", "line")


def _norm_code(c):
    t = F.upper(F.trim(c))
    return F.when(t.rlike("^[0-9]+$"), F.regexp_replace(t, "^0+(?!$)", "")).otherwise(t)


def line_code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Line codes equal up to case, surrounding spaces and leading zeros."""
    d = with_fields(data_lines(_stations(spark, root)).where(F.col("n_fields") >= 15), raw=LINE_CODE)
    per_raw = d.groupBy("raw").agg(F.count(F.lit(1)).alias("_rows")).withColumn("norm_code", _norm_code(F.col("raw")))
    g = per_raw.groupBy("norm_code").agg(
        F.sort_array(F.collect_list("raw")).alias("variants"),
        F.sum("_rows").alias("rows"),
        F.min(F.struct((-F.col("_rows")).alias("k"), F.col("raw"))).alias("_main"),
    )
    return g.where(F.size("variants") >= 2).select("norm_code", "variants", "rows",
                                                    F.col("_main.raw").alias("main_variant"))


def station_name_unicode_variants(spark: SparkSession, root: str) -> DataFrame:
    """Station names equal after NFC normalisation and case folding but stored differently.

    Names are reduced to distinct values (with their row counts) before the
    Python normaliser runs, so it sees each spelling once.
    """
    d = with_fields(data_lines(_stations(spark, root)).where(F.col("n_fields") >= 5), raw=STATION_NAME)
    per_raw = d.groupBy("raw").agg(F.count(F.lit(1)).alias("_rows")).withColumn("name_key", name_key("raw"))
    g = per_raw.groupBy("name_key").agg(F.sort_array(F.collect_list("raw")).alias("variants"),
                                        F.sum("_rows").alias("rows"))
    return g.where(F.size("variants") >= 2).select("name_key", "variants", "rows")


def line_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Per line code: extent and mean position of its station points."""
    d = with_fields(data_lines(_stations(spark, root)).where(F.col("n_fields") >= 15),
                    line_id=LINE_CODE, point=POINT)
    d = with_point(d).where(F.col("lat").isNotNull())
    return d.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"),
    )


def placed_stations(station_text: DataFrame, keys: list[str], lines: DataFrame | None = None) -> DataFrame:
    """Stations (distinct ``keys``) with the point of their first valid line.

    ``lines`` may pass already projected data lines (see :func:`_point_lines`).
    """
    d = _point_lines(station_text) if lines is None else lines
    d = with_point(d.where(F.col("station_id") != "")).where(F.col("lat").isNotNull())
    return first_place_points(d, keys)


def _point_lines(station_text: DataFrame) -> DataFrame:
    """Data lines with at least 15 fields, reduced to the fields the geographic queries read."""
    d = with_fields(data_lines(station_text).where(F.col("n_fields") >= 15),
                    station_id=STATION_ID, zone_id=ZONE_ID, line_id=LINE_CODE, point=POINT)
    return d.select("file_name", "line_no", "station_id", "zone_id", "line_id", "point")


def station_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Stations per 0.01-degree grid cell, with the line codes of those stations.

    The export is read once: its data lines are cut down to five short
    fields (the polygons dropped) and materialised for both branches.
    """
    lines = cut_lineage(_point_lines(_stations(spark, root)))
    stations = placed_stations(None, ["station_id"], lines).select(
        "station_id",
        (F.floor(F.col("lat") * 100) / 100).alias("cell_lat"),
        (F.floor(F.col("lon") * 100) / 100).alias("cell_lon"))
    codes_of = lines.select("station_id", "line_id").distinct()
    counts = stations.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("stations"))
    codes = (stations.join(codes_of, "station_id").select("cell_lat", "cell_lon", "line_id").distinct()
             .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("line_ids")))
    return (counts.join(codes, ["cell_lat", "cell_lon"], "left")
            .select("cell_lat", "cell_lon", "stations", F.coalesce("line_ids", F.lit(0)).alias("line_ids")))


def line_report_requests(spark: SparkSession, root: str,
                         base_url: str = DEFAULT_LINE_REPORTS_BASE) -> DataFrame:
    """One per-line traffic request per line referenced in the station export."""
    d = with_fields(data_lines(_stations(spark, root)).where(F.col("n_fields") >= 13), ref=LINE_REF_NUMBER)
    g = d.where(F.col("ref") != "").groupBy("ref").agg(F.count(F.lit(1)).alias("n_lines"))
    ref = line_ref_of(F.col("ref"))
    return g.select(ref.alias("line_ref"),
                    F.concat(F.lit(base_url.rstrip("/") + "/"), ref, F.lit("/line_reports")).alias("url"),
                    "n_lines")


def stage_station_file(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stage the station export files as text under ``target`` and read the copy back.

    Without a target, a fresh folder under the shared checkpoint root is used.
    """
    target = target or scratch_path(spark, "staged-stations")
    stage_station_files(_stations(spark, root), target)
    return read_staged_files(spark, target)


def _csv_lines(spark: SparkSession, root: str):
    st = _stations(spark, root)
    header = st.where(F.col("line_no") == 0).agg(F.min_by("line", "file_name")).first()[0]
    names = header.split(";") if header is not None else []
    rows = st.where(F.col("line") != F.lit(header)).select("file_name", "line_no", "line",
                                                            csv_fields(F.col("line")).alias("f"))
    f = F.col("f")
    ok = f.isNotNull() & F.forall(F.array(*[F.get(f, i) for i in (2, 24, 25)]),
                                  lambda v: (v == "") | is_number(v))
    return rows, names, ok


def scan_station_csv(spark: SparkSession, root: str) -> DataFrame:
    """The station export read as quote-aware CSV into named, partly typed columns.

    Lines that do not give exactly 28 well-formed fields with numeric (or
    empty) fields 2, 24 and 25 are left to :func:`scan_station_csv_rejects`.
    """
    rows, names, ok = _csv_lines(spark, root)
    typed = {2: "bigint", 24: "double", 25: "double"}
    cols = []
    for i, name in enumerate(names[:WIDTH]):
        v = F.nullif(F.get(F.col("f"), i), F.lit(""))
        if typed.get(i) == "bigint":
            v = F.coalesce(v.try_cast("bigint"), v.try_cast("double").cast("bigint"))
        elif typed.get(i):
            v = v.try_cast(typed[i])
        cols.append(v.alias(name))
    return rows.where(ok).select("file_name", "line_no", *cols)


def scan_station_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Station data lines that do not parse as a 28-field CSV record."""
    rows, _, ok = _csv_lines(spark, root)
    return rows.where(~ok).select("file_name", "line_no", "line")


def _directory_lines(spark: SparkSession, root: str) -> tuple[DataFrame, Column]:
    """Station data lines with the directory's fields by name, and the test that they are usable."""
    st = _stations(spark, root)
    header = st.where(F.col("line_no") == 0).agg(F.min_by("line", "file_name"))
    names = header.select(csv_fields(F.col(header.columns[0]))).first()[0] or STATION_FIELDS
    place = {name: i for i, name in enumerate(names)}
    lines = with_parsed(st.where(F.col("line") != header_of(st)), "f", csv_fields(F.col("line")))
    lines = with_fields(lines.withColumnRenamed("f", "fields"), station_id=place["id_gares"], raw_name=place["nom_gares"],
                        zone_id=place["id_ref_zdc"], ref=place["idrefligc"], point=place["geo_point_2d"])
    return lines.drop("fields"), F.coalesce(F.col("station_id") != "", F.lit(False))


def most_frequent(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, its most frequent non-empty value, ties to the smaller one.

    Values are counted first, so the rows of a hot key are combined before they meet.
    """
    counts = rows.where(F.col(value) != "").groupBy(key, value).agg(F.sum("copies").alias("copies"))
    return counts.groupBy(key).agg(F.min(F.struct(-F.col("copies"), value))[value].alias(value))


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """One row per station of the export: its name, zone, lines and mean position.

    Lines that are no record of 28 fields or name no station are left to
    :func:`station_directory_rejects`.
    """
    lines, usable = _directory_lines(spark, root)
    lines = cut_lineage(with_point(lines.where(usable)).select(
        "station_id", "raw_name", "zone_id", "ref", "lat", "lon", sha256_hex(F.col("line")).alias("line"))
        .dropDuplicates(["line"]).drop("line"))
    counted = lines.groupBy("station_id", "raw_name").agg(F.count(F.lit(1)).alias("copies")).withColumn("name", nfc("raw_name"))
    zones = lines.groupBy("station_id", "zone_id").agg(F.count(F.lit(1)).alias("copies"))
    stations = lines.groupBy("station_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("ref") != "", line_ref_of(F.col("ref"))))).alias("line_refs"),
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    return (stations.join(most_frequent(counted, "station_id", "name"), "station_id", "left")
            .join(most_frequent(zones, "station_id", "zone_id"), "station_id", "left")
            .select("station_id", "name", "zone_id", "line_refs", "lat", "lon"))


def station_directory_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Station data lines that the directory sets aside, with their places."""
    lines, usable = _directory_lines(spark, root)
    return lines.where(~usable).select("file_name", "line_no", "line")
