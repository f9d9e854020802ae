"""Column expressions that read fields out of JSON payloads.

All of them stay inside the JVM: the payload is parsed once into a variant
and fields are read from it by name.  Two details need care:

* Spark's JSON parser stops after the first complete value and ignores what
  follows.  A payload is therefore parsed as the single element of an array,
  ``[<payload>]``: trailing text then breaks the parse or adds elements.  The
  one case that slips through, a payload followed by ``]``, is caught by also
  parsing it as the value of an object field, only when the payload holds a
  ``]`` at all.
* A variant keeps numbers as typed values, so ``1.27560`` would come back as
  ``1.2756``.  Where the text of a number is wanted as written, numbers are
  put in quotes before the payload is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text a lenient number reader accepts inside a JSON string:
# optional sign, digits, optional fraction and exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wrapped(value: Column | str) -> Column:
    """The payload parsed as ``[<payload>]``; null when that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), _col(value), F.lit("]")))


def is_strict_object(value: Column | str, wrapped: Column) -> Column:
    """True when the payload is exactly one JSON object, white space around it.

    ``wrapped`` is ``parse_wrapped(value)``.  Null payloads give false.
    """
    value = _col(value)
    one_element = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    starts_as_object = value.rlike(r"^[ \t\r\n]*\{")
    closes_cleanly = F.when(
        F.instr(value, "]") > 0,
        F.try_parse_json(F.concat(F.lit('{"_":'), value, F.lit("}"))).isNotNull(),
    ).otherwise(F.lit(True))
    return F.coalesce(
        wrapped.isNotNull() & one_element & starts_as_object & closes_cleanly,
        F.lit(False),
    )


def field(wrapped: Column, name: str) -> Column:
    """A top-level field of the payload as a variant.

    SQL null when the field is absent; a variant null when it holds JSON null.
    """
    return F.try_variant_get(wrapped, f"$[0].{name}", "variant")


def field_kind(fv: Column) -> Column:
    """Type name of a field variant: STRING, BOOLEAN, BIGINT, DECIMAL(p,s),
    DOUBLE, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(fv)


def is_number(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_NUMBER_KINDS), F.lit(False))


# A JSON string with the colon that may follow it, and the number after that.
_NAMED_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:?\s*+)(-?[0-9][0-9.eE+-]*+)?'
_NUMBER_AFTER_NAME = r"^\s*+:\s*+(-?[0-9][0-9.eE+-]*+)"


def number_text(value: Column | str, name: str) -> Column:
    """The text of a top-level numeric field exactly as written in the payload.

    Without a backslash no string holds a quote, so a quoted name that stands
    in the payload once is the field's own and its number follows.  Other
    payloads are parsed again.
    """
    value, quoted = _col(value), f'"{name}"'
    before, after = F.substring_index(value, quoted, 1), F.substring_index(value, quoted, -1)
    once = F.octet_length(before) + F.octet_length(after) + F.lit(len(quoted)) == F.octet_length(value)
    return F.when((F.instr(value, "\\") == 0) & once, F.regexp_extract(after, _NUMBER_AFTER_NAME, 1)).otherwise(
        _reparsed_number_text(value, name))


def _reparsed_number_text(value: Column, name: str) -> Column:
    """Every number that follows a field name is put in quotes before parsing,
    so that the parser keeps its text and finds the field at its own level."""
    marked = F.regexp_replace(value, _NAMED_NUMBER, "$1\u0001$2\u0001")
    quoted = F.translate(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), "\u0001", '"')
    return F.try_variant_get(parse_wrapped(quoted), f"$[0].{name}", "string")


def field_as_text(value: Column | str, wrapped: Column, name: str) -> Column:
    """A field as text.

    A JSON string gives its unescaped content, unchanged; a number or boolean
    its JSON text as written; JSON null, an object, an array or an absent
    field give null.
    """
    fv = field(wrapped, name)
    kind = field_kind(fv)
    raw_number = number_text(value, name)
    return (
        F.when(kind == "STRING", F.try_variant_get(fv, "$", "string"))
        .when(kind == "BOOLEAN", F.try_variant_get(fv, "$", "string"))
        .when(is_number(kind),
              F.coalesce(raw_number, F.try_variant_get(fv, "$", "string")))
    )


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# The functions below work on columns already extracted once per row: the
# field variant ``fv``, its ``kind`` (``field_kind``) and its string cast
# ``as_string`` (``try_variant_get(fv, "$", "string")``).  ``decode`` stages
# use them so that Catalyst evaluates each extraction once.

def text_from(value: Column, kind: Column, as_string: Column, name: str) -> Column:
    """Field text from pre-extracted columns; see ``field_as_text``."""
    raw_number = number_text(value, name)
    return (
        F.when((kind == "STRING") | (kind == "BOOLEAN"), as_string)
        .when(is_number(kind), F.coalesce(raw_number, as_string))
    )


def double_from(fv: Column, kind: Column, as_string: Column) -> Column:
    """Lenient double from pre-extracted columns."""
    text = _trimmed(as_string)
    from_text = (
        F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))
        .when(text == "NaN", F.lit(float("nan")))
    )
    value = (
        F.when(is_number(kind), F.try_variant_get(fv, "$", "double"))
        .when(kind == "STRING", from_text)
        .when(kind == "BOOLEAN", F.when(as_string == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
    )
    return F.coalesce(value, F.lit(0.0))


def numeric_from(kind: Column, as_string: Column) -> Column:
    """True for a JSON number or a string the lenient reader takes as a number."""
    text = _trimmed(as_string)
    numeric_string = (kind == "STRING") & (text.rlike(NUMERIC_TEXT) | (text == "NaN"))
    return F.coalesce(is_number(kind) | numeric_string, F.lit(False))


def int_from(fv: Column, kind: Column, as_double: Column) -> Column:
    """Truncated bigint from pre-extracted columns."""
    exact = F.when(is_number(kind), F.try_variant_get(fv, "$", "bigint"))
    return F.coalesce(exact, double_as_int(as_double)).cast("bigint")




def double_as_int(d: Column) -> Column:
    """A double truncated toward zero to a 64-bit integer; NaN gives 0."""
    return F.when(F.isnan(d), F.lit(0)).otherwise(
        F.coalesce(d.try_cast("bigint"), F.lit(0))).cast("bigint")
