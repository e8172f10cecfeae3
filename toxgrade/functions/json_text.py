"""JSON inspection with Spark built-ins: tolerate bare NaN tokens, keep token types.

Message payloads may carry a bare ``NaN`` token (meaning null), which strict
JSON parsers reject.  It is rewritten to ``null`` only outside string
literals: the text is split around its string literals, the non-string
segments are rewritten, and the pieces are zipped back together.  The result
is parsed into a VARIANT, whose per-field schema tells a string from a
number, and ``1`` (an integer) from ``1.0`` (a decimal) or ``1e0`` (a double).

Expensive steps (the rewrite, the parse, each field lookup) are computed in
their own projection and referred to by column, so each runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a JSON string literal; possessive so long texts never backtrack
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def nan_as_null(text: Column) -> Column:
    """``text`` with every bare NaN token outside string literals replaced by null.

    Texts without the letters NaN (nearly all) skip the rewrite altogether.
    """
    segments = F.transform(F.split(text, STRING_LITERAL, -1),
                           lambda s: F.regexp_replace(s, r"\bNaN\b", "null"))
    literals = F.regexp_extract_all(text, F.lit(STRING_LITERAL), 0)
    pieces = F.zip_with(segments, literals, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))
    return F.when(text.contains("NaN"), F.array_join(F.flatten(pieces), "")).otherwise(text)


def _with_last_values(text: Column, fields: tuple[str, ...]) -> Column:
    """One JSON object that repeats keys, as a VARIANT of its ``fields`` with their last values.

    The variant parser refuses repeated keys; the typed reader keeps the last of each.
    """
    columns = "struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">"
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{columns}>")
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v {columns}")
    return F.when((F.size(listed) == 1) & held["v"].isNotNull(), F.try_parse_json(F.to_json(held["v"])))


def with_parsed_object(df: DataFrame, text_col: str, out_col: str, fields: tuple[str, ...], keys_col: str | None = None) -> DataFrame:
    """Add ``out_col``: a VARIANT when the text is exactly one JSON object (surrounding white
    space allowed, bare NaN meaning null), else null; optionally its keys in ``keys_col``.

    Of a key that occurs several times the last value counts; such an object holds ``fields`` only."""
    fixed = df.withColumn("_json_fixed", nan_as_null(F.col(text_col))).withColumn(
        "_json_stripped", F.trim("_json_fixed", F.lit(" \t\n\r")))
    # the parser stops after one value; inside a list of one and inside an object, what follows shows
    parsed = fixed.withColumn("_json_v", F.try_parse_json(F.concat(F.lit('{"v":'), "_json_fixed", F.lit("}")))).withColumn(
        "_json_n", F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "_json_fixed", F.lit("]"))), "$", "array<variant>")))
    braces = F.col("_json_stripped").startswith("{") & F.col("_json_stripped").endswith("}")
    one_object = braces & (F.col("_json_n") == 1) & F.col("_json_v").isNotNull()
    out = parsed.withColumn(out_col, F.when(one_object, F.try_variant_get("_json_v", "$.v", "variant"))
                            .when(braces & F.col("_json_v").isNull(), _with_last_values(F.col("_json_fixed"), fields)))
    if keys_col:
        out = out.withColumn(keys_col, F.when(F.col(out_col).isNotNull(),
                                              F.json_object_keys("_json_fixed")))
    return out.drop("_json_fixed", "_json_v", "_json_n", "_json_stripped")


def field(v: Column, name: str) -> Column:
    """The field as a VARIANT: SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def kind(value: Column) -> Column:
    """'absent', 'null', 'string', 'integer', 'fraction' (decimal point or exponent) or 'other'."""
    schema = F.schema_of_variant(value)
    # 1.0 is a short decimal; an integer beyond 64 bits is one of 19 digits or more
    return (F.when(value.isNull(), F.lit("absent"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | schema.rlike(r"^DECIMAL\((19|[23]\d),\s*0\)"), F.lit("integer"))
            .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
            .otherwise(F.lit("other")))


def as_int(value: Column, value_kind: Column) -> Column:
    """An integer-valued number (1 and 1.0 alike) or a string holding an integer, else null."""
    text = F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, "$", "double")
    in_range = (number >= -2147483648) & (number <= 2147483647)
    return (F.when(value_kind == "integer", F.try_variant_get(value, "$", "int"))
            .when((value_kind == "fraction") & (number == F.floor(number)) & in_range, number.cast("int"))
            .when((value_kind == "string") & text.rlike("^-?[0-9]+$"), text.try_cast("int")))


def as_string(value: Column, value_kind: Column) -> Column:
    return F.when(value_kind == "string", F.try_variant_get(value, "$", "string"))
