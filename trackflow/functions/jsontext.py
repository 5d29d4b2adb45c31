"""Strict JSON checks and keyed-object access on JSON text columns.

Spark's JSON reader is lenient by default: it accepts single quotes, ``NaN`` and trailing text
after the first value. Making the text the first of two elements of an array, and parsing that with
strict options, makes any of those fail or lose the second element, so one parse both validates the
document and reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(",{}]"))


def parse_object(text: Column, schema: str) -> Column:
    """Parse JSON text whose root must be an object; null when it is not valid JSON or not an object."""
    parsed = F.from_json(_wrapped(text), f"array<{schema}>", STRICT)
    # Testing and returning the parsed value by name would parse the text twice.
    whole = F.filter(F.array(parsed), lambda values: F.size(values) == 2)
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def root_problem(text: Column) -> Column:
    """'not_json', 'not_object' or null (a JSON object, white space around it allowed)."""
    # Only what isn't an object, which is rare, is parsed a second time.
    valid = F.size(F.from_json(_wrapped(text), "array<string>", STRICT)) == 2
    return F.when(parse_object(text, "map<string,string>").isNull(), F.when(valid, "not_object").otherwise("not_json"))


def object_members(text: Column) -> Column:
    """Members of a JSON object as ``array<struct<pos, key, value>>`` in document order.

    Repeated keys are all kept. ``value`` is the member's string value, or its JSON text when it is
    an object, array, number or boolean, and null for JSON null. Null when the root is not an object.
    """
    obj = parse_object(text, "map<string,string>")
    return F.transform(
        F.map_entries(obj),
        lambda e, i: F.struct(i.cast("int").alias("pos"), e["key"].alias("key"), e["value"].alias("value")),
    )


# Text in a document that may be a member's string value looking like another JSON value.
_LOOKALIKE = r':\s*"(\s*[\[{]|\\|-?[0-9][0-9.eE+-]*"|true"|false")'
_NOT_A_STRING = r"^(\{|\[|-?[0-9][0-9.eE+-]*$|(true|false)$)"


def string_members(text: Column) -> Column:
    """Which members of a JSON object, by position, are strings; null for documents where the value
    that :func:`object_members` gives tells that already."""
    values = F.map_entries(parse_object(text, "map<string,variant>"))
    return F.when(text.rlike(_LOOKALIKE), F.transform(values, lambda e: F.schema_of_variant(e["value"]) == "STRING"))


def member_json(member: Column, strings: Column) -> Column:
    """The JSON text of a member's value, strings in quotes; ``strings`` is its document's
    :func:`string_members`."""
    value = member["value"]
    is_string = F.coalesce(F.get(strings, member["pos"]), ~value.rlike(_NOT_A_STRING))
    wrapped = F.to_json(F.array(value))
    return F.when(is_string, wrapped.substr(F.lit(2), F.length(wrapped) - 2)).otherwise(value)


def member_types(text: Column) -> Column:
    """Members of a JSON object as :func:`object_members` gives them, with the JSON type of the value
    ('string', 'number', 'boolean', 'null', 'object' or 'array') in its place."""
    def of_variant(value: Column) -> Column:
        schema = F.schema_of_variant(value)
        named = F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array")
        return named.when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null").otherwise("number")

    def of_text(member: Column) -> Column:
        value, name = member["value"], F.to_json(F.array(member["key"]))
        quoted = F.contains(text, F.concat(name.substr(F.lit(2), F.length(name) - 2), F.lit(':"')))
        return (F.when(value.isNull(), "null").when(quoted | ~value.rlike(_NOT_A_STRING), "string").when(value.startswith("{"), "object")
                .when(value.startswith("["), "array").when(value.isin("true", "false"), "boolean").otherwise("number"))

    def typed(i: Column, key: Column, kind: Column) -> Column:
        return F.struct(i.cast("int").alias("pos"), key.alias("key"), kind.alias("value"))

    variants = F.map_entries(parse_object(text, "map<string,variant>"))
    # An object inside with a repeated name has no variant; the values' text then tells their types.
    return F.coalesce(F.transform(variants, lambda e, i: typed(i, e["key"], of_variant(e["value"]))),
                      F.transform(object_members(text), lambda m: typed(m["pos"], m["key"], of_text(m))))


def sorted_by_key(members: Column) -> Column:
    """Members ordered by (key, pos); the input of :func:`last_occurrence`."""
    return F.array_sort(
        F.transform(members, lambda m: F.struct(m["key"].alias("key"), m["pos"].alias("pos"), m["value"].alias("value")))
    )


def last_occurrence(ordered: Column) -> Column:
    """Keep, for each key, only its last member, as a dict load would.

    ``ordered`` holds :func:`sorted_by_key` output. Each member is paired with the key of the
    member after it and kept when that key differs; no lambda refers back to the array, so the
    work stays linear in the number of members wherever the optimizer moves the expression.
    """
    next_keys = F.concat(F.slice(F.transform(ordered, lambda m: m["key"]), 2, F.size(ordered)),
                         F.array(F.lit(None).cast("string")))
    paired = F.zip_with(ordered, next_keys, lambda m, nk: F.when(F.coalesce(nk != m["key"], F.lit(True)), m))
    return F.filter(paired, lambda m: m.isNotNull())


def with_resolved_members(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the members of JSON object ``text`` with repeated keys resolved to their last
    occurrence (null when ``text`` is not an object)."""
    tmp = f"__{out}_sorted"
    return (df.withColumn(tmp, sorted_by_key(object_members(F.col(text))))
              .withColumn(out, last_occurrence(F.col(tmp))).drop(tmp))


def has_member(text: Column, name: str) -> Column:
    """True when the JSON object text has a member called ``name`` (even with a null value)."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(name)), F.lit(False))
