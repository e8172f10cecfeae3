"""Message payload encoding and decoding, and request-body inspection, as JVM expressions.

Encoding is a plain ``to_json`` with null fields kept.  Decoding has to tell
apart things a typed JSON reader erases -- a flag written ``1`` versus
``1.0`` versus ``"1"``, a bare ``NaN`` token versus ``null``, an absent field
versus a null one -- and it must report undecodable bytes instead of failing.
It parses into a VARIANT (see ``json_text``) and reads each field's type, so
the whole decode stays inside Spark's code-generated stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxgrade.functions.json_text import as_int, as_string, field, kind, with_parsed_object
from toxgrade.schemas import FLAGS

TEXT_FIELD = "comment_text"
PAYLOAD_FIELDS = (TEXT_FIELD, *FLAGS)

BAD_REASONS = ("null_value", "not_utf8", "not_json_object")

def encode_payload(text_col: str = TEXT_FIELD, flags=FLAGS) -> Column:
    """UTF-8 JSON object of the text and flags, nulls written as JSON null."""
    body = F.to_json(F.struct(F.col(text_col).alias(TEXT_FIELD), *[F.col(f) for f in flags]),
                     {"ignoreNullFields": "false"})
    return F.encode(body, "UTF-8")


def decode_payloads(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add reason (null when good), the text, six flags and defects for a message value column.

    Bad: a null value ('null_value'), bytes that are not UTF-8 ('not_utf8'),
    or text that is not one JSON object ('not_json_object'; a bare NaN token
    is allowed and means null).  The text is the JSON string value, else
    null; a flag is an integer-valued number or a string holding an integer,
    else null.  Defects list what is odd about a good payload.
    """
    names = list(df.columns)
    text = df.withColumn("_p_text", F.col(value_col).cast("string"))
    parsed = with_parsed_object(text, "_p_text", "_p_obj", PAYLOAD_FIELDS, "_p_keys")
    fields = parsed.select("*", *[field(F.col("_p_obj"), f).alias(f"_p_v_{f}") for f in PAYLOAD_FIELDS])
    kinds = fields.select("*", *[kind(F.col(f"_p_v_{f}")).alias(f"_p_k_{f}") for f in PAYLOAD_FIELDS])
    value = F.col(value_col)
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(~F.is_valid_utf8("_p_text"), F.lit("not_utf8"))
              .when(F.col("_p_obj").isNull(), F.lit("not_json_object")))
    k = lambda f: F.col(f"_p_k_{f}")
    any_kind = lambda wanted: reduce(lambda a, b: a | b, [k(f) == wanted for f in FLAGS])
    defects = F.array(
        F.when(k(TEXT_FIELD) == "absent", F.lit("text_absent")),
        F.when(k(TEXT_FIELD) == "null", F.lit("text_null")),
        F.when(k(TEXT_FIELD).isin("integer", "fraction", "other"), F.lit("text_not_string")),
        F.when(any_kind("absent"), F.lit("flag_absent")),
        F.when(any_kind("null"), F.lit("flag_null")),
        F.when(any_kind("string"), F.lit("flag_as_string")),
        F.when(any_kind("fraction"), F.lit("flag_with_fraction_syntax")),
        F.when(F.exists("_p_keys", lambda key: ~key.isin(*PAYLOAD_FIELDS)), F.lit("extra_field")))
    staged = kinds.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return staged.select(
        *names, "reason",
        F.when(good, as_string(F.col(f"_p_v_{TEXT_FIELD}"), k(TEXT_FIELD))).alias(TEXT_FIELD),
        *[F.when(good, as_int(F.col(f"_p_v_{f}"), k(f))).alias(f) for f in FLAGS],
        F.when(good, F.filter(defects, lambda d: d.isNotNull())).alias("defects"))


def request_bodies(df: DataFrame, body_col: str = "body", out_col: str = "_b") -> DataFrame:
    """Add a struct of what the scoring endpoints validate in a request body:
    is_object, text (when a string), text_ok, comments (when a list of strings), comments_ok.
    Extra fields are ignored."""
    names = list(df.columns)
    parsed = with_parsed_object(df, body_col, "_r_obj", ("text", "comments"))
    fields = parsed.select("*", field(F.col("_r_obj"), "text").alias("_r_text"),
                           field(F.col("_r_obj"), "comments").alias("_r_comments"),
                           F.try_variant_get("_r_obj", "$.comments", "array<variant>").alias("_r_elems"))
    kinds = fields.select("*", kind(F.col("_r_text")).alias("_r_text_kind"),
                          (F.coalesce(F.schema_of_variant("_r_comments").startswith("ARRAY"), F.lit(False))
                           & F.coalesce(F.forall("_r_elems", lambda x: kind(x) == "string"), F.lit(False)))
                          .alias("_r_comments_ok"))
    return kinds.select(*names, F.struct(
        F.col("_r_obj").isNotNull().alias("is_object"),
        as_string(F.col("_r_text"), F.col("_r_text_kind")).alias("text"),
        (F.col("_r_text_kind") == "string").alias("text_ok"),
        F.when(F.col("_r_comments_ok"), F.try_variant_get("_r_obj", "$.comments", "array<string>"))
        .alias("comments"),
        F.col("_r_comments_ok").alias("comments_ok")).alias(out_col))
