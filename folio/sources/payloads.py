"""Request bodies to rows: JSON objects, JSON lists and URL-encoded forms.

JSON is parsed into Spark's VARIANT type, so every field's JSON type is
known: a number is never mistaken for text, and falsy values (null, false,
0, '', [], {}) are told apart from missing ones exactly as the service does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOOK_FIELDS = ["title", "author", "image_url", "publication_year"]
NOT_A_LIST = "Expected a JSON list of book objects"
NOT_AN_OBJECT = "not an object"
FIELD_NOT_TEXT = "field not text"


def kind(v: Column) -> Column:
    """The JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (null), ARRAY<...> or OBJECT<...>; NULL when absent."""
    return F.schema_of_variant(v)


def is_number(k: Column) -> Column:
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def truthy(v: Column, k: Column | None = None) -> Column:
    """Python truthiness of a parsed JSON value; absent counts as falsy.
    ``k`` is the value's kind when already computed."""
    k = kind(v) if k is None else k
    return (F.when(v.isNull() | (k == "VOID"), F.lit(False))
            .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(is_number(k), F.try_variant_get(v, "$", "double") != 0)
            .when(k == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
            .when(k.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
            .when(k.startswith("OBJECT"), k != "OBJECT<>")
            .otherwise(F.lit(True)))


def parse_json(body: Column) -> Column:
    """The JSON value a body holds, NULL when it is malformed.

    Spark's parser stops after the first value, so the body is parsed as the
    only element of a list and as the only field of an object: text after the
    value breaks at least one of them. Of repeated keys the last one counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def text_field(f: Column, k: Column) -> tuple[Column, Column]:
    """(value, bad) for a text field value of kind ``k``: strings untouched,
    falsy values NULL, ``bad`` when the field is a truthy non-string."""
    is_str = k == "STRING"
    s = F.try_variant_get(f, "$", "string")
    value = F.when(is_str & (F.length(s) > 0), s)
    bad = truthy(f, k) & ~is_str
    return value, F.coalesce(bad, F.lit(False))


def is_json_type(content_type: Column) -> Column:
    mime = F.lower(F.trim(F.split(F.coalesce(content_type, F.lit("")), ";").getItem(0)))
    return (mime == "application/json") | (mime.startswith("application/") & mime.endswith("+json"))


def _url_decode(c: Column) -> Column:
    return F.coalesce(F.try_url_decode(c), F.replace(c, F.lit("+"), F.lit(" ")))


def form_field(body: Column, name: str) -> Column:
    """First value of ``name`` in an URL-encoded form body; '' becomes NULL."""
    pairs = F.filter(F.split(F.coalesce(body, F.lit("")), "&"), lambda p: F.length(p) > 0)
    keyed = F.filter(pairs, lambda p: _url_decode(F.substring_index(p, "=", 1)) == F.lit(name))
    first = F.get(keyed, 0)
    raw = F.when(first.contains("="), F.substring(first, F.locate("=", first) + 1, F.lit(1 << 30))) \
        .otherwise(F.lit(""))
    return F.when(first.isNotNull(), F.nullif(_url_decode(raw), F.lit("")))


def parse_payloads(submissions: DataFrame) -> DataFrame:
    """One row per submitted item: ``submission_id, route, item_index,
    title, author, image_url, publication_year, parse_error``.

    Single-item routes give item 0; a list gives one row per element,
    numbered from 0; a list route with no value gives one row with NULL
    item_index, and one whose value is not a list the same row with the
    list error.

    Each body is parsed once: a chain of projections turns it into an array
    of items, which is exploded, so no filter or union re-parses a body.
    """
    json_body = is_json_type(F.col("content_type"))
    s = submissions.select("submission_id", "route", "body", json_body.alias("_json"),
                           F.when(json_body, parse_json(F.col("body"))).alias("_p"))
    s = s.select("submission_id", "route", "body", "_json", "_p", kind(F.col("_p")).alias("_kp"))
    s = s.select("submission_id", "route", "body", "_json",
                 F.when(truthy(F.col("_p"), F.col("_kp")), F.col("_p")).alias("_v"))
    s = s.select("submission_id", "route", "body", "_json", "_v",
                 F.try_variant_get(F.col("_v"), "$", "array<variant>").alias("_arr"))

    def item(idx, obj, error, form, element):
        return F.struct(idx.cast("int").alias("idx"), obj.alias("obj"), error.cast("string").alias("err"),
                        F.lit(form).alias("form"), F.lit(element).alias("element"))

    none = F.lit(None)
    is_form = (F.col("route") == "/api/add_book") & ~F.col("_json")
    items = (F.when(is_form, F.array(item(F.lit(0), none.cast("variant"), none, True, False)))
             .when(F.col("route").isin("/api/books", "/api/add_book"),
                   F.array(item(F.lit(0), F.col("_v"), none, False, False)))
             .when(F.col("_arr").isNotNull(),
                   F.transform("_arr", lambda x, i: item(i, x, none, False, True)))
             .otherwise(F.array(item(none, none.cast("variant"),
                                     F.when(F.col("_v").isNotNull(), F.lit(NOT_A_LIST)), False, False))))
    e = s.filter(F.col("route").isin("/api/books", "/api/add_book", "/api/seed")).select(
        "submission_id", "route", "body", F.explode(items).alias("_it"))
    e = e.select("submission_id", "route", "body", F.col("_it.idx").alias("item_index"),
                 F.col("_it.obj").alias("_obj"), F.col("_it.err").alias("_err"),
                 F.col("_it.form").alias("_form"), F.col("_it.element").alias("_element"))
    e = e.select("*", *[field(F.col("_obj"), f).alias(f"_f_{f}") for f in BOOK_FIELDS])
    e = e.select("*", kind(F.col("_obj")).alias("_k_obj"),
                 *[kind(F.col(f"_f_{f}")).alias(f"_k_{f}") for f in BOOK_FIELDS])
    judged = [text_field(F.col(f"_f_{f}"), F.col(f"_k_{f}")) for f in BOOK_FIELDS]
    is_obj = F.coalesce(F.col("_k_obj").startswith("OBJECT"), F.lit(False))
    any_bad = judged[0][1]
    for _, b in judged[1:]:
        any_bad = any_bad | b
    error = (F.when(F.col("_err").isNotNull(), F.col("_err"))
             .when(F.col("_form") | (F.col("item_index").isNull()), F.lit(None))
             .when(F.col("_obj").isNull() & ~F.col("_element"), F.lit(None))
             .when(~is_obj, F.lit(NOT_AN_OBJECT))
             .when(any_bad, F.lit(FIELD_NOT_TEXT)))
    values = [F.when(F.col("_form"), form_field(F.col("body"), f)).when(is_obj, v).alias(f)
              for (v, _), f in zip(judged, BOOK_FIELDS)]
    return e.select("submission_id", "route", F.col("item_index").cast("int").alias("item_index"), *values,
                    error.alias("parse_error"))
