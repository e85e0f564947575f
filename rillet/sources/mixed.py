"""A feed whose elements mix integers, decimals, strings, booleans, arrays and
reading objects, each element arriving as JSON text.

Elements are parsed into Spark's ``VARIANT`` type, tagged with their kind, and
reading objects have their ``time``, ``info``, ``ID`` and ``value`` members
extracted.  Malformed JSON is tagged ``invalid`` rather than failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON number text without a fraction or an exponent.
_INTEGER_JSON = r"\A\s*-?(0|[1-9][0-9]*)\s*\z"
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _is_numeric(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def _string_member(v: Column, name: str) -> Column:
    return F.when(
        _member_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string")
    )


def element_kind(payload: Column, parsed: Column) -> Column:
    """Kind of a JSON element: integer, decimal, string, boolean, null, array,
    object, invalid (not JSON) or missing (no payload)."""
    t = F.schema_of_variant(parsed)
    return (
        F.when(payload.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(_is_numeric(t) & payload.rlike(_INTEGER_JSON), F.lit("integer"))
        .when(_is_numeric(t), F.lit("decimal"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("invalid"))
    )


def ingest_mixed(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Tag each element with its kind and pull reading fields out of objects.

    Output adds ``element`` (the parsed ``VARIANT``), ``kind`` and
    ``r_time, r_info, r_ID, r_value``; reading fields are null for kinds other
    than ``object``.  ``r_value`` accepts a number or a numeric string.
    """
    p = F.col(payload)
    # the parser stops after the first value; inside a list and an object, text after it is an error
    whole = F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))).isNotNull()
    whole &= F.try_parse_json(F.concat(F.lit('{"v":'), p, F.lit("}"))).isNotNull()
    parsed = F.when(whole, F.try_parse_json(p))
    with_v = feed.withColumn("element", parsed)
    v = F.col("element")
    is_obj = F.col("kind") == "object"
    value_type = _member_type(v, "value")
    r_value = F.when(
        _is_numeric(value_type) | (value_type == "STRING"),
        F.try_variant_get(v, "$.value", "double"),
    )
    return (
        with_v.withColumn("kind", element_kind(p, v))
        .withColumn("r_time", F.when(is_obj, _string_member(v, "time")))
        .withColumn("r_info", F.when(is_obj, _string_member(v, "info")))
        .withColumn("r_ID", F.when(is_obj, _string_member(v, "ID")))
        .withColumn("r_value", F.when(is_obj, r_value))
    )
