"""Strict parsing of JSON response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, get, lit, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "end_of_body"


def parse_json_object(body: Column, schema: StructType) -> Column:
    """Parse ``body`` with ``schema``, returning null unless it is exactly one valid JSON object.

    ``from_json`` stops after the first value, so it accepts an object with trailing content. To detect
    that, the body is wrapped in a two-element array with a sentinel holding the body's hash. The
    sentinel is parsed as the second element only if the body is exactly one value.
    """
    checksum = xxhash64(body)
    wrapped = concat(
        lit("["),
        body,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    element_schema = StructType(
        [*schema.fields, StructField(_SENTINEL_FIELD, LongType())]
    )
    parsed = from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)
    validated = F.filter(
        array(parsed), lambda elements: get(elements, 1)[_SENTINEL_FIELD] == checksum
    )
    return get(get(validated, 0), 0)
