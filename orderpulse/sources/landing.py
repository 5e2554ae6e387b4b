"""Parse raw feed answers (JSON text per request) into feed rows.

An answer is valid when it is a JSON array whose elements are all objects; an
empty array is valid and yields no rows. Anything else (no body, empty text,
truncated JSON, an HTML error page, a single object, an array holding other
values) is quarantined with a reason. Parsing runs in the JVM under an
explicit schema; a page holds at most one page size of elements, so the
explode is bounded per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.config import BILLING_ANSWER_KEYS, ORDER_ANSWER_KEYS


def answer_schema(keys: Sequence[str]) -> T.ArrayType:
    """Array of objects whose listed keys are read as text.

    JSON strings keep their exact text (escapes decoded); numbers keep their
    digits; JSON null and missing keys give null; other keys are ignored.
    """
    return T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in keys]))


def answer_reason(body: Column, elements: Column, length: Column) -> Column:
    """Why an answer is invalid, or null when it is a valid array of objects."""
    return (
        F.when(body.isNull(), F.lit("no_body"))
        .when(F.trim(body) == "", F.lit("empty_body"))
        .when(length.isNull() & body.rlike(r"^\s*\{"), F.lit("not_an_array"))
        .when(length.isNull(), F.lit("not_json"))
        .when(elements.isNull() | F.exists(elements, lambda e: e.isNull()), F.lit("element_not_object"))
    )


def parse_answers(pages: DataFrame, keys: Sequence[str], body: str = "body") -> DataFrame:
    """Add ``elements`` (parsed array), ``n_elements``, ``valid`` and ``reason``.

    The whole text must be one JSON array: it is parsed as the only value of an
    object and of an array, so text after it, a second array or single quotes
    make it invalid.
    """
    b = F.col(body)
    wrapped = T.StructType([T.StructField("answer", answer_schema(keys))])
    elements = F.from_json(
        F.concat(F.lit('{"answer":'), b, F.lit("}")), wrapped, {"allowSingleQuotes": "false"})["answer"]
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    length = F.when(alone & (elements.isNotNull() | ~b.contains("'")), F.json_array_length(b))
    parsed = pages.withColumns({"elements": elements, "_len": length})
    reason = answer_reason(b, F.col("elements"), F.col("_len"))
    parsed = parsed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return parsed.withColumns(
        {"valid": valid, "n_elements": F.when(valid, F.col("_len")).otherwise(F.lit(0)).cast("bigint")}
    ).drop("_len")


def answer_rows(parsed: DataFrame, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per element of each valid answer: ``carry`` columns, row_no, fields.

    ``row_no`` is the element's 1-based position; fields are named by the
    lower-cased key.
    """
    exploded = parsed.where(F.col("valid")).select(*carry, F.posexplode("elements").alias("_pos", "_e"))
    return exploded.select(
        *carry,
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        *[F.col(f"_e.{k}").alias(k.lower()) for k in keys],
    )


def quarantine(parsed: DataFrame, carry: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Invalid answers with the reason they were rejected."""
    return parsed.where(~F.col("valid")).select(*carry, "reason")


ORDER_KEYS = ORDER_ANSWER_KEYS
BILLING_KEYS = BILLING_ANSWER_KEYS


def read_answer_files(spark, path: str, keys: Sequence[str] = ORDER_ANSWER_KEYS) -> DataFrame:
    """Read answers saved as JSON files (one array of objects per file) under ``path``.

    Files are parsed whole (``multiLine``) under an explicit all-text schema;
    keys are lower-cased and each row carries its source file. A file that
    is not valid JSON yields a ``_corrupt_record`` row instead of failing.
    """
    schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in keys] + [T.StructField("_corrupt_record", T.StringType())]
    )
    raw = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    return raw.select(
        F.input_file_name().alias("source_file"),
        *[F.col(k).alias(k.lower()) for k in keys],
        "_corrupt_record",
    )
