"""JSON documents as Spark VARIANT values: parsing, type tests, flattening.

Probe output and policy documents are schemaless JSON. They are parsed once
with ``try_parse_json`` (null for invalid text, truncated documents and
objects that repeat a key) and inspected with variant casts, so no JSON
handling ever runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands behind a document while it is parsed; see ``parse_document``.
_END = "end of document"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text) -> Column:
    """VARIANT of a JSON text, or null when it is not valid JSON.

    The parser stops at the end of a value and ignores what follows. As the
    first of two array elements, a document with text behind it is invalid.
    The text is parsed once: the lambda binds the result for both looks at it."""
    both = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f', "{_END}"]')))
    return F.transform(F.array(both), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant")))[0]


def as_object(v) -> Column:
    """The members of a JSON object as map<string, variant>; null otherwise."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def as_array(v) -> Column:
    """The elements of a JSON array as array<variant>; null otherwise."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def member(v, name: str) -> Column:
    """One member of an object (SQL null when missing)."""
    return F.variant_get(_col(v), f"$['{name}']", "variant") if "." in name \
        else F.try_variant_get(_col(v), f"$.{name}", "variant")


def is_object(v) -> Column:
    return as_object(v).isNotNull()


def is_string(v) -> Column:
    return F.schema_of_variant(_col(v)) == F.lit("STRING")


def is_integer(v) -> Column:
    """True for a JSON integer (not a fraction, string or boolean)."""
    return F.schema_of_variant(_col(v)).isin(*_INTEGER_TYPES)


def string_value(v) -> Column:
    """The text of a JSON string; null for any other type."""
    return F.when(is_string(v), F.variant_get(_col(v), "$", "string"))


def int_value(v) -> Column:
    """A JSON integer as int; null for other types or when out of range."""
    return F.when(is_integer(v), F.try_variant_get(_col(v), "$", "int"))


def scalar_text(v) -> Column:
    """Text of a scalar leaf: strings as they are, integers as digits,
    'true'/'false' for booleans and '' for JSON null."""
    return F.coalesce(F.try_variant_get(_col(v), "$", "string"), F.lit(""))


ENTRIES = "array<struct<key:string,value:string>>"
_NODES = "array<struct<key:string,value:variant,members:map<string,variant>>>"


# A member name with a dot in it, or one that may have an escaped dot.
DOTTED_NAME = r'\.[^"]*(?:\\"[^"]*)*"\s*:|\\u002[eE]'


def _ordered_leaves_sql(source: str, text: str) -> str:
    """SQL text of the leaves of ``source`` in the order of its JSON ``text``.

    VARIANT sorts the members of an object by name; ``from_json`` keeps their
    order. So each node carries its text, and its place: the positions of the
    members on the way to it.
    """
    members = "try_variant_get(n.value, '$', 'map<string,variant>')"
    texts = "from_json(n.text, 'map<string,string>')"
    root = (f"named_struct('key', cast(null as string), 'value', {source}, 'text', {text}, "
            f"'place', cast(array() as array<int>))")
    children = (f"flatten(transform(filter(acc.nodes, n -> {members} is not null), n -> transform(map_keys({texts}), "
                f"(k, i) -> named_struct('key', concat_ws('.', n.key, k), 'value', try_element_at({members}, k), "
                f"'text', try_element_at({texts}, k), 'place', concat(n.place, array(i))))))")
    leaves = (f"transform(filter(acc.nodes, n -> {members} is null and try_variant_get(n.value, '$', 'array<variant>') is null), "
              f"n -> named_struct('place', n.place, 'key', n.key, 'value', coalesce(try_variant_get(n.value, '$', 'string'), '')))")
    start = (f"named_struct('nodes', array({root}), 'leaves', "
             f"cast(array() as array<struct<place:array<int>,key:string,value:string>>))")
    levels = f"length({text}) - length(replace({text}, '{{', '')) + 1"
    found = (f"aggregate(sequence(1, {levels}), {start}, (acc, lvl) -> named_struct('nodes', {children}, "
             f"'leaves', concat(acc.leaves, {leaves})), acc -> array_sort(acc.leaves))")
    return f"transform({found}, e -> named_struct('key', e.key, 'value', e.value))"


def _flatten_sql(source: str, text: str | None = None) -> str:
    """SQL text of ``flatten_entries`` over the VARIANT column ``source``.

    Written as one SQL expression so it is parsed in a single call; built
    from PySpark lambdas it costs thousands of round trips to the JVM.
    Each node carries its members (the cast of its value to a map), so a
    value is cast once, when it is reached.
    """
    obj = "try_variant_get({}, '$', 'map<string,variant>')"
    arr = "try_variant_get({}, '$', 'array<variant>')"
    no_nodes = f"cast(array() as {_NODES})"
    no_leaves = f"cast(array() as {ENTRIES})"

    def node(key: str, value: str) -> str:
        return f"named_struct('key', {key}, 'value', {value}, 'members', {obj.format(value)})"

    start = (f"named_struct('nodes', coalesce(transform(map_entries({obj.format(source)}), "
             f"e -> {node('e.key', 'e.value')}), {no_nodes}), 'leaves', {no_leaves})")
    child = node("concat(n.key, '.', c.key)", "c.value")
    children = (f"flatten(transform(filter(acc.nodes, n -> n.members is not null), "
                f"n -> transform(map_entries(n.members), c -> {child})))")
    leaves = (f"transform(filter(acc.nodes, n -> n.members is null and {arr.format('n.value')} is null), "
              f"n -> named_struct('key', n.key, 'value', "
              f"coalesce(try_variant_get(n.value, '$', 'string'), '')))")
    step = (f"(acc, lvl) -> CASE WHEN size(acc.nodes) = 0 THEN acc ELSE "
            f"named_struct('nodes', {children}, 'leaves', concat(acc.leaves, {leaves})) END")
    # No document nests objects deeper than it has opening braces.
    plain = f"to_json({source})"
    levels = f"coalesce(length({plain}) - length(replace({plain}, '{{', '')), 0)"
    flat = f"aggregate(sequence(0, {levels}), {start}, {step}, acc -> acc.leaves)"
    # Two leaves share a dotted key only when a member name holds a '.'; then
    # the last entry of each key is kept, in the order of last occurrence.
    # The flattened array is bound once as the lambda variable f.
    ordered = "f" if text is None else f"CASE WHEN {text} IS NULL THEN f ELSE {_ordered_leaves_sql(source, text)} END"
    keep_last = (f"aggregate({ordered}, {no_leaves}, "
                 f"(acc, e) -> concat(filter(acc, a -> a.key != e.key), array(e)))")
    return (f"element_at(transform(array({flat}), f -> CASE WHEN "
            f"size(array_distinct(transform(f, e -> e.key))) = size(f) THEN f "
            f"ELSE {keep_last} END), 1)")


def flatten_entries(source: str, text: str | None = None) -> Column:
    """Every scalar leaf of the JSON object in column ``source`` reached
    through objects only, as array<struct<key, value>>.

    Keys are the member names on the way joined by '.'; values are
    ``scalar_text``. Arrays and all they hold give nothing, as does an empty
    object; a non-object gives an empty array. When two leaves give the
    same dotted key (a member name that itself contains '.'), the later
    entry wins: the later one in the document, if ``text`` is an SQL
    expression of its JSON text, and else the later one by name.

    The object is walked breadth first by a fold over as many levels as the
    document can have. Its accumulator carries the current level's nodes, so
    each level is computed once, and levels beyond the last cost nothing.
    """
    return F.expr(_flatten_sql(f"`{source}`", text))


def flatten_map(source: str) -> Column:
    """``flatten_entries`` as map<string, string>."""
    return F.map_from_entries(flatten_entries(source))


def with_flattened(df: DataFrame, source: str, out: str, text: str | None = None) -> DataFrame:
    """``df`` with column ``out`` = ``flatten_entries`` of column ``source``."""
    return df.withColumn(out, flatten_entries(source, text))
