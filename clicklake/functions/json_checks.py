"""JSON type checks on VARIANT values.

Raw payloads are parsed once into Spark's VARIANT type; these predicates then
decide, per value, whether it can be stored in a column of a declared Spark
type without guessing.  The rules are strict where a silent cast would hide a
defect: text never passes for a number or a boolean, and an object or array
never passes for a scalar (Spark's JSON reader would turn it into JSON text).
Numbers do pass for strings, because the catalog stores some ids as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def parse_exact(text: Column) -> Column:
    """The text's one JSON value as VARIANT, or NULL when it isn't exactly one.

    Spark's parser stops after the first value and ignores what follows.  Here the
    text is the first element of an array that ends with a hash of the text as its
    second.  Text after the value moves or hides that element, or breaks the array.
    An object with a repeated field name is no value, as either one could be meant."""
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def only(v: Column) -> Column:
        alone = (F.try_variant_get(v, "$[1]", "bigint") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(v, "$[0]", "variant"))

    return F.get(F.transform(F.array(pair), only), F.lit(0))


def _false() -> Column:
    return F.lit(False)


def variant_kind(v: Column) -> Column:
    """Spark's schema string of a VARIANT value: 'STRING', 'BIGINT',
    'DECIMAL(2,1)', 'DOUBLE', 'BOOLEAN', 'VOID' (JSON null), 'OBJECT<…>' or
    'ARRAY<…>'.  NULL when the value is absent."""
    return F.schema_of_variant(v)


def is_missing(v: Column) -> Column:
    """Absent (SQL NULL) or JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), _false())


def is_container(v: Column) -> Column:
    """True for a JSON object or array."""
    return F.coalesce(variant_kind(v).rlike("^(OBJECT|ARRAY)"), _false())


def as_object(v: Column, probe_field: str = "_") -> Column:
    """``v`` when it is a JSON object, else NULL.  The cast to a one-field
    struct succeeds exactly for objects and does not walk the value."""
    return F.when(F.try_variant_get(v, "$", f"struct<`{probe_field}`: variant>").isNotNull(), v)


def _child(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _has_string_leaf(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StringType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_string_leaf(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_string_leaf(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_string_leaf(dtype.valueType)
    return False


def _deep_container_in_strings(v: Column, dtype: T.DataType) -> Column:
    """Variant-only check: an object or array where ``dtype`` wants a string."""
    if isinstance(dtype, T.StringType):
        return is_container(v)
    if isinstance(dtype, T.StructType):
        found = _false()
        for f in dtype.fields:
            if _has_string_leaf(f.dataType):
                found = found | _deep_container_in_strings(_child(v, f.name), f.dataType)
        return found
    if isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(v, "$", "array<variant>")
        return F.coalesce(F.exists(elements, lambda e: _deep_container_in_strings(e, dtype.elementType)), _false())
    if isinstance(dtype, T.MapType):
        values = F.map_values(F.try_variant_get(v, "$", "map<string,variant>"))
        return F.coalesce(F.exists(values, lambda x: _deep_container_in_strings(x, dtype.valueType)), _false())
    return _false()


def _looks_like_json_text(s: Column) -> Column:
    return F.coalesce(s.startswith("{") | s.startswith("["), _false())


def container_in_string_field(typed: Column, v: Column, dtype: T.DataType) -> Column:
    """True when a string field of ``dtype`` received an object or array.

    Spark's JSON reader stores such a value as its JSON text instead of
    failing, so it cannot be told apart from a genuine text value by the
    typed result alone.  The typed text is used as a cheap filter — only a
    value that starts with '{' or '[' is looked up in the parsed VARIANT
    ``v`` — so ordinary rows pay one string comparison per text field.
    """
    if isinstance(dtype, T.StringType):
        return F.coalesce(F.when(_looks_like_json_text(typed), is_container(v)), _false())
    if isinstance(dtype, T.StructType):
        found = _false()
        for f in dtype.fields:
            if _has_string_leaf(f.dataType):
                found = found | container_in_string_field(typed[f.name], _child(v, f.name), f.dataType)
        return found
    if isinstance(dtype, T.MapType) and isinstance(dtype.valueType, T.StringType):
        suspicious = F.exists(F.map_values(typed), _looks_like_json_text)
        return F.coalesce(F.when(suspicious, _deep_container_in_strings(v, dtype)), _false())
    if _has_string_leaf(dtype):
        return _deep_container_in_strings(v, dtype)
    return _false()
