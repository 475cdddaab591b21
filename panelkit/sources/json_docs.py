"""Stored responses of a statistics web service, parsed with Spark's JSON functions.

A response body is a JSON array of variables; each variable has ``resultados``,
an array of results, and each result has ``series``, an array of items with a
``localidade`` and a ``serie`` map from year text to value text.  Bodies are
parsed per row with ``from_json`` (no Python), so the work spreads over all
tasks; a body that is not a well-formed JSON array parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOCALITY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("nivel", T.StructType([T.StructField("id", T.StringType()), T.StructField("nome", T.StringType())])),
        T.StructField("nome", T.StringType()),
    ]
)
SERIES_ITEM = T.StructType(
    [
        T.StructField("localidade", LOCALITY),
        T.StructField("serie", T.MapType(T.StringType(), T.StringType())),
    ]
)
RESULT = T.StructType([T.StructField("series", T.ArrayType(SERIES_ITEM))])
VARIABLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("variavel", T.StringType()),
        T.StructField("unidade", T.StringType()),
        T.StructField("resultados", T.ArrayType(RESULT)),
    ]
)
RESPONSE = T.ArrayType(VARIABLE)


def is_json(body: Column) -> Column:
    """True when the whole text is one well-formed JSON value (cut-off text or text after it gives false)."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def is_json_array(body: Column) -> Column:
    """True when the whole text is a well-formed JSON array."""
    return is_json(body) & F.json_array_length(body).isNotNull()


def parse_response(body: Column) -> Column:
    """The body as ``array<variable>``, or NULL when it is not a well-formed JSON array."""
    return F.when(is_json_array(body), F.from_json(body, RESPONSE))


def first_series(parsed: Column) -> Column:
    """Series of the first result of the first variable (NULL when any level is absent)."""
    return F.get(F.get(parsed, 0).getField("resultados"), 0).getField("series")
