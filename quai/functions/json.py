"""JSON helpers over feed bodies and topic payloads.

Bodies are parsed with ``from_json`` against narrow schemas so that the
work stays inside the JVM and Catalyst can prune unused members. A member
declared as STRING keeps its raw JSON text when it holds an object or an
array, which is how whole payloads are passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The three topics a feed page is split into, in publication order.
FEED_TOPICS = ("line_reports", "links", "disruptions")

PAGINATION = T.StructType([
    T.StructField("start_page", T.StringType()),
    T.StructField("items_on_page", T.StringType()),
    T.StructField("items_per_page", T.StringType()),
    T.StructField("total_result", T.StringType()),
])

SEVERITY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("effect", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("priority", T.StringType()),
])

PT_OBJECT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("embedded_type", T.StringType()),
])

DISRUPTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("cause", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("severity", SEVERITY),
    T.StructField("application_periods", T.ArrayType(T.StructType([
        T.StructField("begin", T.StringType()),
        T.StructField("end", T.StringType()),
    ]))),
    T.StructField("updated_at", T.StringType()),
    T.StructField("messages", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
    ]))),
    T.StructField("impacted_objects", T.ArrayType(T.StructType([
        T.StructField("pt_object", PT_OBJECT),
    ]))),
])

LINE_REPORT = T.StructType([
    T.StructField("line", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("impacts", T.ArrayType(T.StringType())),
])

LINK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("rel", T.StringType()),
])

#: Typed view of a status-200 feed body.
FEED_BODY = T.StructType([
    T.StructField("pagination", PAGINATION),
    T.StructField("line_reports", T.ArrayType(LINE_REPORT)),
    T.StructField("links", T.ArrayType(LINK)),
    T.StructField("disruptions", T.ArrayType(DISRUPTION)),
])

#: Raw view of a feed body: each topic member kept as its JSON text.
FEED_BODY_RAW = T.StructType([T.StructField(t, T.StringType()) for t in FEED_TOPICS])

_FAILFAST = {"mode": "FAILFAST"}


def is_json_object_text(c: Column) -> Column:
    """Cheap structural test: the text starts with ``{`` after white space."""
    return F.ltrim(c).startswith("{")


def is_json_array_text(c: Column) -> Column:
    """Cheap structural test: the text starts with ``[`` after white space."""
    return F.ltrim(c).startswith("[")


def parse_object(c: Column, schema: T.StructType, what: str = "body", only_if: Column | None = None) -> Column:
    """Parse a JSON object, failing the job on malformed JSON or a non-object.

    ``only_if`` limits the strict parse to the rows it holds for (NULL
    elsewhere). Pass the row filter here as well: Spark may evaluate
    expressions pushed below a filter before the filter itself, so the
    guard must live inside the expression.
    """
    strict = F.when(
        is_json_object_text(c), F.from_json(c, schema, _FAILFAST)
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a JSON object: "), F.substring(c, 1, 80))).cast(schema))
    return strict if only_if is None else F.when(only_if, strict)


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add the parsed value ``parsed`` as column ``name``, evaluated once per row.

    Spark pushes filters below projections by copying the projected
    expression into the filter, so a filter on fields of a parsed body would
    re-run the JSON parse for each field it reads. An outer explode of a
    one-element array is a boundary such filters cannot cross, keeps every
    row exactly once and infers no filter of its own.
    """
    return df.select("*", F.explode_outer(F.array(parsed)).alias(name))


#: Texts from this size on may be too large for Spark's VARIANT, which then reads as NULL.
LARGE_JSON_BYTES = 16 << 20


def parse_variant(c: Column) -> Column:
    """JSON text as VARIANT, NULL when malformed; the job fails on a text too large to tell."""
    too_large = F.raise_error(F.format_string("a JSON text of %d bytes does not parse: too large or malformed",
                                              F.octet_length(c))).cast("variant")
    return F.coalesce(F.try_parse_json(c), F.when(F.octet_length(c) >= LARGE_JSON_BYTES, too_large))


def is_valid_json(c: Column) -> Column:
    """True when the text parses as JSON (NULL input gives NULL)."""
    return F.when(c.isNotNull(), parse_variant(c).isNotNull())


def json_text(c: Column) -> Column:
    """Member text as published: the JSON ``null`` literal for an absent member."""
    return F.coalesce(c, F.lit("null"))


def numeric_total(c: Column) -> Column:
    """A pagination total given as a JSON number or a numeric string, as BIGINT."""
    return F.trim(c).try_cast("decimal(38,6)").cast("bigint")
