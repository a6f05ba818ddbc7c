"""JSON predicates and typed member access, built on Spark's VARIANT type.

A line is parsed once into a VARIANT; every later test reads that value, so a
field's JSON kind is known exactly (the text ``"1"`` and the number ``1`` differ,
a missing member and a JSON ``null`` differ) and unknown members survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space allowed before a value.
_JSON_SPACE = "[ \\t\\n\\r]*"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_leading(text: Column | str) -> Column:
    """VARIANT of the complete standard JSON value the text starts with, else NULL.

    Text after the first value is ignored.  Unquoted or single-quoted keys,
    repeated keys in one object, cut-off and blank texts give NULL.
    """
    return F.try_parse_json(_c(text))


def parse_whole(text: Column | str) -> Column:
    """VARIANT of the text when the whole text is exactly one standard JSON value, else NULL.

    The text is parsed as the first element of an array whose second one is the
    text's hash.  Anything after the first value moves the hash or cuts it off.
    """
    mark = F.xxhash64(_c(text))
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "bigint") == mark, F.variant_get(wrapped, "$[0]", "variant"))


def with_parsed(df: DataFrame, parsed: Column, name: str = "doc") -> DataFrame:
    """Add a parsed VARIANT column that is computed exactly once per row.

    The value is produced by a one-element ``explode`` rather than a plain
    projection: the optimizer pushes filters through projections by inlining
    their expressions, which would repeat the JSON parse for every reference
    in the filter, but it cannot inline a generator's output.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def starts_object(text: Column | str) -> Column:
    """True when the first non-blank character is ``{`` (cheap object test after parsing)."""
    return _c(text).rlike("^" + _JSON_SPACE + "\\{")


def member(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL NULL when absent, VARIANT null for JSON null."""
    return F.variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT: object, array, string, number, boolean or null (NULL if absent)."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == F.lit("STRING"), F.lit("string"))
            .when(s == F.lit("BOOLEAN"), F.lit("boolean"))
            .when(s == F.lit("VOID"), F.lit("null"))
            .otherwise(F.lit("number")))


def is_null_or_absent(m: Column) -> Column:
    return m.isNull() | F.is_variant_null(m)


def text_of(m: Column) -> Column:
    """The content of a JSON string member, NULL for any other kind or when absent."""
    return F.when(F.schema_of_variant(m) == F.lit("STRING"), F.variant_get(m, "$", "string"))


def integer_of(m: Column) -> Column:
    """A JSON integer member (no fraction, no exponent) that fits a bigint, else NULL."""
    return F.when(F.schema_of_variant(m) == F.lit("BIGINT"), F.try_variant_get(m, "$", "bigint"))


def number_of(m: Column) -> Column:
    """Any JSON number member as a double, else NULL."""
    return F.when(kind(m) == F.lit("number"), F.try_variant_get(m, "$", "double"))


def scalar_text(m: Column) -> Column:
    """A member as text: a string's content, any other value's JSON text; NULL if absent/null."""
    return F.when(is_null_or_absent(m), F.lit(None).cast("string")) \
        .when(F.schema_of_variant(m) == F.lit("STRING"), F.variant_get(m, "$", "string")) \
        .otherwise(F.to_json(m))


def array_of(m: Column) -> Column:
    """A JSON array member as ``array<variant>``, NULL for other kinds."""
    return F.try_variant_get(m, "$", "array<variant>")


def object_map(m: Column) -> Column:
    """A JSON object member as ``map<string,variant>``, NULL for other kinds."""
    return F.try_variant_get(m, "$", "map<string,variant>")


def put(obj: Column, key: str, value: Column) -> Column:
    """Set or overwrite one key of a ``map<string,variant>``, keeping all other members."""
    return F.map_concat(F.map_filter(obj, lambda k, _v: k != F.lit(key)),
                        F.create_map(F.lit(key), value.cast("variant")))


def drop_null_members(obj: Column) -> Column:
    """Remove members whose value is JSON null (absent and null are treated alike)."""
    return F.map_filter(obj, lambda _k, v: ~F.is_variant_null(v))


def plain_json(m: Column) -> Column:
    """A member's JSON text for comparisons, NULL if it is absent or null.  Equal numbers have equal texts."""
    return F.when(~is_null_or_absent(m), F.to_json(m))
