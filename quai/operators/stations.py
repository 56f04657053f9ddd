"""Operators over the station export, landed as ``station_text``.

A station export is a ``;``-separated text file whose first line is the
header. The analytics read it as plain lines: the header is the text at
line 0 of the first file (by name), every line equal to it is dropped
wherever it appears, and fields are cut at every separator with no quote
handling. Positions used: 0 point, 3 station id, 4 station name, 7 zone id,
8 zone name, 12 line reference number, 14 line code, 15 mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quai.functions.json import with_parsed
from quai.functions.text import field, split_fields

POINT, STATION_ID, STATION_NAME, ZONE_ID, ZONE_NAME = 0, 3, 4, 7, 8
LINE_REF_NUMBER, LINE_CODE, MODE = 12, 14, 15
#: Prefix that turns field 12 into a catalog ``line_ref``.
LINE_REF_PREFIX = "line:RVL:"
#: Number of fields of a well-formed station line.
STATION_WIDTH = 28
#: Field names of the station export, in file order (its header line).
STATION_FIELDS = (
    "geo_point_2d", "geo_shape", "objectid_1", "id_gares", "nom_gares", "nom_so_gar", "nom_su_gar",
    "id_ref_zdc", "nom_zdc", "id_ref_zda", "nom_zda", "idrefliga", "idrefligc", "res_com",
    "indice_lig", "mode", "tertrain", "terrer", "termetro", "tertram", "terval", "exploitant",
    "idf", "principal", "x", "y", "picto", "nom_iv",
)
STATION_HEADER = ";".join(STATION_FIELDS)


def header_of(station_text: DataFrame) -> Column:
    """Scalar subquery: the text at line_no 0 of the file with the smallest name.

    Evaluated once by Spark; the filter on ``line_no`` is pushed into the scan.
    """
    return (station_text.where(F.col("line_no") == 0)
            .agg(F.min_by("line", "file_name")).scalar())


def data_lines(station_text: DataFrame, header: Column | None = None) -> DataFrame:
    """Lines unequal to the header, with their split ``fields`` and ``n_fields``."""
    h = header_of(station_text) if header is None else header
    # The split is pinned behind a boundary so that later filters on the
    # fields do not re-split each line (lines may hold kilobyte polygons).
    split = with_parsed(station_text.where(F.col("line") != h), "fields", split_fields("line"))
    return split.withColumn("n_fields", F.size("fields"))


def require_fields(df: DataFrame, minimum: int, job: str) -> DataFrame:
    """Fail the job when a data line has fewer than ``minimum`` fields."""
    check = F.when(F.col("n_fields") < minimum, F.raise_error(F.format_string(
        f"{job}: line %s of %s has %d fields, fewer than {minimum}",
        F.col("line_no").cast("string"), F.col("file_name"), F.col("n_fields"))))
    return df.where(check.isNull())


def require_nonempty(df: DataFrame, job: str) -> DataFrame:
    """Fail fast when there is no data line at all (a one-row probe)."""
    if df.isEmpty():
        raise ValueError(f"{job}: the station export has no data line")
    return df


def with_fields(df: DataFrame, **positions: int) -> DataFrame:
    """Add named columns for the given 0-based field positions."""
    return df.select("*", *[field("fields", i).alias(name) for name, i in positions.items()])


def line_ref_of(number: Column) -> Column:
    """Catalog ``line_ref`` built from field 12."""
    return F.concat(F.lit(LINE_REF_PREFIX), number)


def zones_by_line(lines: DataFrame, keys: list[str], zone: str = "zone_id",
                  partitions: int | None = None) -> DataFrame:
    """Per key: station-line count and the sorted list of zone ids, duplicates kept.

    Lines are first counted per key and zone, over which those of a hot key
    spread; only the counts meet at the key. Its list then is as long as the
    result asks; callers that only need counts use :func:`count_by_line`.
    With ``partitions``, rows are hash-partitioned by key into that many
    partitions first, and both aggregations reuse that partitioning.
    """
    if partitions:
        lines = lines.repartition(partitions, *keys)
    counted = lines.groupBy(*keys, F.col(zone).alias("_zone")).agg(F.count(F.lit(1)).alias("_n"))
    zones = F.sort_array(F.collect_list(F.when(F.col("_zone").isNotNull(), F.struct("_zone", "_n"))))
    return counted.groupBy(*keys).agg(F.sum("_n").alias("n_stations"), zones.alias("_zones")).select(
        *keys, "n_stations", F.flatten(F.transform("_zones", lambda z: F.array_repeat(z["_zone"], z["_n"].cast("int")))).alias("zone_ids"))


def count_by_line(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Station-line count per key, partially aggregated before the shuffle."""
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_stations"))


_LAT_LON = r"^\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*$"


def with_point(df: DataFrame, source: str = "point") -> DataFrame:
    """Parse ``'lat, lon'`` into ``lat`` and ``lon`` (NULL when malformed)."""
    ok = F.col(source).rlike(_LAT_LON)
    return df.withColumns({
        "lat": F.when(ok, F.regexp_extract(source, _LAT_LON, 1).cast("double")),
        "lon": F.when(ok, F.regexp_extract(source, _LAT_LON, 2).cast("double")),
    })


def first_place_points(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the point of its line with the smallest (file_name, line_no).

    ``min`` over a struct is a partial aggregate, so a hot key is combined
    on the map side before the shuffle.
    """
    first = F.min(F.struct("file_name", "line_no", "lat", "lon"))
    return (lines.groupBy(*keys).agg(first.alias("_f"))
            .select(*keys, F.col("_f.lat").alias("lat"), F.col("_f.lon").alias("lon")))


def line_zone_pairs(station_text: DataFrame) -> DataFrame:
    """Distinct (line_id, zone_id) served pairs: lines with >= 15 fields and a zone."""
    d = with_fields(data_lines(station_text).where(F.col("n_fields") >= 15),
                    line_id=LINE_CODE, zone_id=ZONE_ID)
    return d.where(F.col("zone_id") != "").select("line_id", "zone_id").distinct()
