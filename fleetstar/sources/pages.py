"""Landed API response bodies to rows.

A landed page is `(extract_date, page, body)`. Bodies are parsed once with an
explicit schema; a body that is not valid JSON is kept aside (its text length is
reported) instead of being silently turned into NULLs. Blank bodies mark the end
of paging and give nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar import schemas as S

_CORRUPT = "_corrupt_record"

CATALOG_BODY = T.StructType(
    [
        T.StructField(
            "_embedded",
            T.StructType(
                [
                    T.StructField(
                        "elements",
                        T.ArrayType(
                            T.StructType(
                                [T.StructField("id", T.LongType()), T.StructField("custom_fields_values", S.BAG)]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

_STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sort", T.IntegerType()),
        T.StructField("is_archive", T.BooleanType()),
    ]
)
_PIPELINE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("_embedded", T.StructType([T.StructField("statuses", T.ArrayType(_STATUS))])),
    ]
)
PIPELINES_BODY = T.StructType(
    [
        T.StructField("_embedded", T.StructType([T.StructField("pipelines", T.ArrayType(_PIPELINE))])),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

_LEAD_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("pipeline_id", T.LongType()),
        T.StructField("price", S.DEC),
        T.StructField("created_at", T.LongType()),
        T.StructField("updated_at", T.LongType()),
        T.StructField("custom_fields_values", S.BAG),
    ]
)
LEADS_BODY = T.StructType(
    [
        T.StructField("_embedded", T.StructType([T.StructField("leads", T.ArrayType(_LEAD_ENTRY))])),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# The next number outside of strings, after all that stands before it.
_NEXT_NUMBER = r'(?s)\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)(-?\d[\d.eE+-]*+)'

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}


def is_blank(body: Column) -> Column:
    """Empty or white-space-only bodies: the normal end of paging."""
    return body.isNull() | (F.trim(body, F.lit(" \t\r\n")) == F.lit(""))


def is_json(body: Column) -> Column:
    """Whether a body is exactly one valid JSON value of any kind.

    The body is read as the only element of an array, so trailing text and a second
    value show up, and single quotes and NaN are not let through.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), body, F.lit("\n]")), T.ArrayType(T.StringType()), strict)
    return F.coalesce(F.size(element) == 1, F.lit(False))


def _as_text(kind: T.DataType) -> T.DataType:
    """The same nested type with text for all plain values."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind.fields])
    return T.ArrayType(_as_text(kind.elementType)) if isinstance(kind, T.ArrayType) else T.StringType()


def _parsed(pages: DataFrame, schema: T.StructType) -> DataFrame:
    """Non-blank pages with `doc` (the parsed body) and `malformed` flag.

    Values are read as text and then typed one by one, so a value of the wrong type is
    null itself and costs nothing else of its page. Numbers are put in quotes before, as
    the parser would write them anew (2500.50 as 2500.5).
    """
    doc = F.from_json(F.regexp_replace("body", _NEXT_NUMBER, '$1"$2"'), _as_text(schema), _PARSE_OPTIONS)
    return pages.where(~is_blank(F.col("body"))).withColumn("doc", doc.try_cast(schema)).withColumn("malformed", ~is_json(F.col("body")))


def _passthrough(pages: DataFrame) -> list[str]:
    return ["landing_seq"] if "landing_seq" in pages.columns else []


def catalog_elements(pages: DataFrame) -> DataFrame:
    """One row per catalog element: extract_date, page, pos, id, custom_fields_values.

    Element order and repeated pages are kept; `pos` is the 0-based index in the
    page's `_embedded.elements`. Values of the bag are text: a JSON number keeps its
    JSON spelling. Malformed and blank bodies give no rows.
    """
    extra = _passthrough(pages)
    parsed = _parsed(pages, CATALOG_BODY).where(~F.col("malformed"))
    return parsed.select(
        "extract_date", "page", *extra, F.posexplode("doc._embedded.elements").alias("pos", "e")
    ).select(
        "extract_date",
        "page",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.id").alias("id"),
        F.col("e.custom_fields_values").alias("custom_fields_values"),
        *extra,
    )


def malformed_pages(pages: DataFrame, source: str) -> DataFrame:
    """Bodies that are neither blank nor one valid JSON value: source, extract_date, page, body_chars."""
    parsed = _parsed(pages, T.StructType([T.StructField(_CORRUPT, T.StringType())]))
    return parsed.where("malformed").select(
        F.lit(source).alias("source"),
        "extract_date",
        "page",
        F.char_length("body").cast("bigint").alias("body_chars"),
    )


def pipeline_statuses(pages: DataFrame) -> DataFrame:
    """One row per status of each pipeline of each fetch.

    Columns: extract_date, status_id, pipeline_id, pipeline_name, status_name,
    status_sort, is_archive (missing or null reads as false). A pipeline without
    statuses gives no row.
    """
    parsed = _parsed(pages, PIPELINES_BODY).where(~F.col("malformed"))
    pipelines = parsed.select("extract_date", F.explode("doc._embedded.pipelines").alias("p"))
    return pipelines.select("extract_date", "p.id", "p.name", F.explode("p._embedded.statuses").alias("s")).select(
        "extract_date",
        F.col("s.id").alias("status_id"),
        F.col("id").alias("pipeline_id"),
        F.col("name").alias("pipeline_name"),
        F.col("s.name").alias("status_name"),
        F.col("s.sort").alias("status_sort"),
        F.coalesce(F.col("s.is_archive"), F.lit(False)).alias("is_archive"),
    )


def lead_entries(pages: DataFrame, pipeline_id: int | None = S.RENTAL_PIPELINE_ID) -> DataFrame:
    """One row per entry of `_embedded.leads` in lead API bodies, in page order.

    Columns: extract_date, page, pos, id, name, status_id, pipeline_id, price,
    created_at, updated_at, custom_fields_values. With `pipeline_id` set, only that
    pipeline's leads are kept.
    """
    extra = _passthrough(pages)
    parsed = _parsed(pages, LEADS_BODY).where(~F.col("malformed"))
    rows = parsed.select(
        "extract_date", "page", *extra, F.posexplode("doc._embedded.leads").alias("pos", "e")
    ).select(
        "extract_date",
        "page",
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"e.{f.name}").alias(f.name) for f in _LEAD_ENTRY.fields],
        *extra,
    )
    if pipeline_id is not None:
        rows = rows.where(F.col("pipeline_id") == F.lit(pipeline_id))
    return rows
