"""Decoding and encoding of tick JSON without a hand-written parser.

Decoding uses Spark's variant type: ``try_parse_json`` parses the text once
on the JVM, ``schema_of_variant`` tells each field's JSON type, and
``variant_get`` extracts it.  A text counts as one JSON object only when
nothing follows the object.

Field texts follow the tick record layout: a JSON string gives its
content, a JSON number gives its literal text, null or absent gives null.
An object, array or boolean where a scalar is expected makes the record
undecodable.

``with_fields`` stages the work as separate projections (object, field
values, field types), so that each piece is computed once per row and the
generated code stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _container(depth: int) -> str:
    """A pattern of a JSON object or array with at most ``depth`` levels of others inside it."""
    inner = f"|{_container(depth - 1)}" if depth else ""
    return r'[\[{](?:[^\[\]{}"]++|' + _STRING + inner + r")*+[\]}]"


#: A string, which is kept, or a container, which is not.
_STRING_OR_CONTAINER = f"(?s)({_STRING})|{_container(3)}"

OBJ = "_obj"
_MARK = "end of text"
_FIELDS = "_own_fields"


def parse_object(text: Column) -> Column:
    """VARIANT holding the single JSON object in ``text``, else null.

    The text is parsed as the first element of an array whose second one is a
    mark.  The text is one JSON value exactly when the mark comes back as the
    second element and nothing follows it; the parser ignores what stands
    after a closed array, so a text that closes it loses the mark.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))
    second, third = (F.variant_get(wrapped, f"$[{k}]", "variant") for k in (1, 2))
    single = (F.schema_of_variant(second) == "STRING") & (second.cast("string") == _MARK) & third.isNull()
    return F.when(text.rlike(r"^\s*\{") & single, F.variant_get(wrapped, "$[0]", "variant"))


def value_col(name: str) -> Column:
    return F.col(f"_v_{name}")


def type_col(name: str) -> Column:
    return F.col(f"_t_{name}")


def with_fields(df: DataFrame, text: Column, names: list[str]) -> DataFrame:
    """Add the parsed object, and per field its VARIANT value and JSON type name.

    The type is STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (JSON null),
    OBJECT<...>, ARRAY<...> or BOOLEAN, and null when the field is absent.
    Of a repeated key the last value counts; the session is set to accept such objects.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = df.withColumn(OBJ, parse_object(text))
    staged = staged.withColumns({f"_v_{n}": F.variant_get(F.col(OBJ), f"$.{n}", "variant") for n in names})
    return staged.withColumns({f"_t_{n}": F.schema_of_variant(value_col(n)) for n in names})


def drop_fields(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(OBJ, *[f"_v_{n}" for n in names], *[f"_t_{n}" for n in names])


def kind_of(value: Column) -> Column:
    """JSON type of a VARIANT: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(value)
    named = F.when(t == "VOID", "null").when(t.rlike(_NUMERIC_TYPE), "number")
    return named.otherwise(F.lower(F.regexp_extract(t, "^[A-Z]+", 0)))


def is_scalar(name: str) -> Column:
    """True when the field is absent, null, a string or a number."""
    t = type_col(name)
    return t.isNull() | t.isin("VOID", "STRING") | t.rlike(_NUMERIC_TYPE)


def is_integer(name: str) -> Column:
    """True when the field is absent, null, or a 64-bit integer, written as a number or as text."""
    t = type_col(name)
    text = value_col(name).cast("string")
    fits = text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull()
    return t.isNull() | (t == "VOID") | t.rlike(_INTEGER_TYPE) | ((t == "STRING") & fits)


def with_number_literals(df: DataFrame, raw: Column, names: list[str]) -> DataFrame:
    """Add ``_l_<field>``: the literal text of each field that is a JSON number.

    Computed in its own projection and only for numeric fields, so the
    search of the raw text runs once per numeric field and never for
    strings.  What lies inside other objects and arrays is left out of the search (up to
    eight levels of them), and of a repeated key the last counts.
    Requires the columns of ``with_fields``.
    """
    numeric = {n: type_col(n).rlike(_NUMERIC_TYPE) for n in names}
    fields = F.regexp_replace(F.regexp_replace(raw, r"^\s*\{|\}\s*$", ""), _STRING_OR_CONTAINER, "$1")
    fields = F.when(reduce(Column.__or__, numeric.values()), F.regexp_replace(fields, _STRING_OR_CONTAINER, "$1"))
    found = {n: F.regexp_extract(_FIELDS, rf'(?s)^.*"{n}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) for n in names}
    return df.withColumn(_FIELDS, fields).withColumns({f"_l_{n}": F.when(numeric[n], found[n]) for n in names}).drop(_FIELDS)


def drop_literals(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(*[f"_l_{n}" for n in names])


def text_of(name: str) -> Column:
    """Text of a scalar field: string content, number literal, or null.

    The variant keeps decimal literals exactly; for numbers written with an
    exponent or trailing zeros the literal found by ``with_number_literals``
    is kept when it denotes the same double.
    """
    t = type_col(name)
    v = value_col(name)
    literal = F.col(f"_l_{name}")
    as_text = F.variant_get(v, "$", "string")
    same = (literal != "") & (literal.try_cast("double") == F.variant_get(v, "$", "double"))
    return F.when(t == "STRING", as_text).when(
        t.rlike(_NUMERIC_TYPE), F.when(same, literal).otherwise(as_text)
    )


def double_of(name: str, parse_text) -> Column:
    """A measure field as a DOUBLE without going through its text.

    A JSON number converts exactly as its literal would parse; a JSON string
    goes through ``parse_text``; anything else is null.
    """
    t = type_col(name)
    v = value_col(name)
    return F.when(t.rlike(_NUMERIC_TYPE), F.variant_get(v, "$", "double")).when(
        t == "STRING", parse_text(F.variant_get(v, "$", "string"))
    )


def bigint_of(name: str) -> Column:
    """A 64-bit integer field that may also be written as integer text."""
    t = type_col(name)
    v = value_col(name)
    return F.when(t.rlike(_INTEGER_TYPE), F.variant_get(v, "$", "bigint")).when(
        t == "STRING", F.variant_get(v, "$", "string").try_cast("bigint")
    )


def string_of(name: str) -> Column:
    """A field's text when it is a string or a number (the variant's rendering), else null."""
    t = type_col(name)
    return F.when((t == "STRING") | t.rlike(_NUMERIC_TYPE), F.variant_get(value_col(name), "$", "string"))


def is_json_null_text(text: Column) -> Column:
    """True for a null text, an all-white-space text or the JSON literal ``null``."""
    return text.isNull() | text.rlike(r"^\s*(null)?\s*$")


def encode_object(fields: dict[str, Column]) -> Column:
    """JSON object text with every key written, nulls included.

    Doubles are written as JSON numbers, and NaN and the infinities as the
    strings NaN, Infinity and -Infinity.
    """
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})
