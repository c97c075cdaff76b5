"""Decoding and encoding of customer messages and CSV lines.

Messages are UTF-8 lines holding the eleven shopper fields in record order,
comma-separated and unquoted.  Parsing is positional and forgiving: a missing
or unconvertible field becomes null and the row is kept.  Every conversion is
a guarded native expression (pattern check, then ``try_cast``), so a bad value
never fails the task under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schema import CUSTOMER_FIELDS

# Plain decimal forms accepted for integer and floating fields.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: str | Column = "value") -> Column:
    """Bytes (or text) as a UTF-8 string."""
    return _col(value).cast("string")


def strip_one_cr(text: Column) -> Column:
    """Remove a single carriage return at the very end of the text."""
    return F.regexp_replace(text, r"\r\z", "")


def to_integer(text: Column, dtype: str = "int") -> Column:
    """Text in plain decimal form to an integer type; anything else is null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def to_double(text: Column) -> Column:
    """Text in plain decimal form to a double; anything else is null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_boolean(text: Column, true_text: str = "true", false_text: str = "false") -> Column:
    """'true' / 'false' in any case; anything else is null."""
    low = F.lower(text)
    return F.when(low == true_text, F.lit(True)).when(low == false_text, F.lit(False))


def convert_text(text: Column, dtype: T.DataType) -> Column:
    """Convert one text field to the record's type with the rules above."""
    if isinstance(dtype, T.LongType):
        return to_integer(text, "bigint")
    if isinstance(dtype, T.IntegerType):
        return to_integer(text, "int")
    if isinstance(dtype, T.DoubleType):
        return to_double(text)
    if isinstance(dtype, T.BooleanType):
        return to_boolean(text)
    return text


def split_fields(text: Column, n: int) -> list[Column]:
    """The first ``n`` comma-separated fields of the text; missing ones are null."""
    parts = F.split(text, ",", -1)
    return [F.try_element_at(parts, F.lit(i + 1)) for i in range(n)]


def typed_fields(parts: str | Column) -> list[Column]:
    """The eleven typed shopper fields from an array of text fields in record order, aliased by name."""
    return [convert_text(F.try_element_at(_col(parts), F.lit(i)), t).alias(n) for i, (n, t) in enumerate(CUSTOMER_FIELDS, 1)]


def csv_fields(line: str | Column) -> Column:
    """All fields of one CSV line as an array of text, however many there are.

    Fields may be double-quoted, with inner quotes doubled; the quotes are removed.
    """
    # With a comma in front, every match holds at least that comma, so none is empty.
    found = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), F.lit(1))
    return F.transform(
        found, lambda f: F.when(f.rlike(r'(?s)^".*"\z'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )


def read_once(df: DataFrame, keep: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """``df`` with the columns ``keep`` and ``fields``, each field computed once per row.

    A later filter on plain columns moves ahead of them and computes each field anew
    wherever it names it.  It does not move ahead of ``inline``.
    """
    return df.select(*keep, F.struct(*fields).alias("_read")).select(*keep, F.inline(F.array("_read")))


def csv_message_fields(value: str | Column = "value", strip_cr: bool = True) -> list[Column]:
    """The eleven typed shopper fields of a raw CSV message, aliased by name."""
    text = decode_utf8(value)
    if strip_cr:
        text = strip_one_cr(text)
    return typed_fields(F.split(text, ",", -1))


def csv_message_text_fields(value: str | Column = "value") -> list[Column]:
    """The eleven fields of a raw message as untouched text, aliased by name."""
    raw = split_fields(decode_utf8(value), len(CUSTOMER_FIELDS))
    return [r.alias(n) for r, (n, _) in zip(raw, CUSTOMER_FIELDS)]


def json_message_fields(value: str | Column = "value") -> list[Column]:
    """The eleven shopper fields of a JSON-object message, matched by name.

    Matching is case-sensitive; a field of the wrong JSON type is null, and a
    value that is not a JSON object gives all-null fields.
    """
    # Text fields are read as variants first: read as text, a number or an object would become text too.
    schema = T.StructType([T.StructField(n, T.VariantType() if isinstance(t, T.StringType) else t) for n, t in CUSTOMER_FIELDS])
    parsed = F.from_json(decode_utf8(value), schema, {"mode": "PERMISSIVE"})

    def field(name: str, dtype: T.DataType) -> Column:
        found = parsed.getField(name)
        if isinstance(dtype, T.StringType):
            return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))
        return found

    return [field(n, t).alias(n) for n, t in CUSTOMER_FIELDS]


CSV_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def plain_number(c: str | Column) -> Column:
    """A double as its shortest exact text, written without an exponent, so that ``to_double`` reads it back."""
    text = _col(c).cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", "")
    # How many digits stand before the point.
    whole = F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).try_cast("int") + 1
    size = F.length(digits)
    moved = (
        F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits))
        .when(whole >= size, F.concat(digits, F.repeat(F.lit("0"), whole - size), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), whole), F.lit("."), digits.substr(whole + 1, size)))
    )
    return F.when(text.contains("E"), F.concat(F.when(text.startswith("-"), "-").otherwise(""), moved)).otherwise(text)


def csv_line(columns: list[str | Column]) -> Column:
    """Standard CSV text of the given columns: quoted only where needed,
    quotes doubled, null as an empty field, booleans as true/false."""
    return F.to_csv(F.struct(*[_col(c) for c in columns]), CSV_WRITE_OPTIONS)
