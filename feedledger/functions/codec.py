"""JSON codec for feed payloads, as native column expressions.

Decoding parses each payload once with ``from_json`` into one VARIANT per
schema field.  A variant keeps the JSON type of the value, which the payload
rules need: a number in a text field becomes its JSON text, an object or
array there makes the record undecodable, and an integer field accepts a
JSON integer, a decimal number (truncated toward zero) or text made of an
optional minus and digits.  ``from_json`` itself gives the remaining rules:
unknown fields are skipped without being built, a repeated field keeps its
last value, text after the root object is ignored, and a root that is not an
object lands in the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

CORRUPT = "_corrupt_record"

# Parser options: strict JSON, so single-quoted payloads and NaN or Infinity are rejected.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Bounds of a signed 64-bit integer, as doubles (both exactly representable).
_LONG_MIN_DOUBLE = -9.223372036854775808e18
_LONG_END_DOUBLE = 9.223372036854775808e18


def utf8_text(raw: Column) -> Column:
    """Bytes as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def variant_schema(fields: tuple[str, ...]) -> StructType:
    """One VARIANT per payload field plus the corrupt-record column."""
    return StructType(
        [StructField(f, VariantType()) for f in fields]
        + [StructField(CORRUPT, StringType())]
    )


def parse_payload(text: Column, fields: tuple[str, ...]) -> Column:
    """Parse JSON text into a struct of variants (null for an empty text)."""
    return F.from_json(text, variant_schema(fields), JSON_OPTIONS)


def root_is_object(parsed: Column) -> Column:
    """True when the text held one JSON object (after optional white space)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def json_kind(value: Column) -> Column:
    """JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...>, VOID for a JSON null; null for a missing field."""
    return F.schema_of_variant(value)


def _is_structure(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def text_field(value: Column, kind: Column) -> tuple[Column, Column]:
    """(text, bad) for a string field.

    A JSON string keeps its exact text; a number or boolean becomes its JSON
    text; null or missing gives null; an object or array is bad.
    """
    bad = F.coalesce(_is_structure(kind), F.lit(False))
    return F.when(~bad, value.cast("string")), bad


def integer_field(value: Column, kind: Column) -> tuple[Column, Column]:
    """(long, bad) for a 64-bit integer field.

    Accepts a JSON integer, a decimal number truncated toward zero, or text
    of an optional minus and digits; anything else, or a value outside the
    signed 64-bit range, is bad.  Null or missing gives a null, not bad.
    """
    as_double = F.try_variant_get(value, "$", "double")
    as_text = F.try_variant_get(value, "$", "string")
    truncated = F.split_part(as_text, F.lit("."), F.lit(1))  # exact at any number of digits
    number = (
        F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
        .when(kind.startswith("DECIMAL"), truncated.try_cast("bigint"))
        .when(
            (kind == "DOUBLE")
            & (as_double >= F.lit(_LONG_MIN_DOUBLE))
            & (as_double < F.lit(_LONG_END_DOUBLE)),
            as_double.cast("bigint"),
        )
        .when(
            (kind == "STRING") & as_text.rlike(r"\A-?[0-9]+\z"),
            as_text.try_cast("bigint"),
        )
    )
    missing = kind.isNull() | (kind == "VOID")
    return number, ~missing & number.isNull()


def encode_payload(fields: tuple[str, ...]) -> Column:
    """Compact JSON object of ``fields`` in order, null fields written as null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
