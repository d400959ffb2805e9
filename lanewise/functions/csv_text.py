"""Column expressions for strict parsing of a single CSV line.

``from_csv`` requires the same column order for all rows and silently repairs malformed quotes and
padded numbers. It is unsuitable because headers vary between exports and bad lines must be flagged.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted text format for each data type.
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A-?[0-9]++(\.[0-9]++)?\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}
# Bit flags for the types observed in a column. Numeric types are ordered from narrowest to widest.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp_ntz": 8, "string": 16}


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def snake_case(header: Column) -> Column:
    """Normalize a header field to a column name, for columns with no declared schema."""
    name = F.translate(ascii_lower(header), "-", "_")
    return F.when(name == "start_ime", "start_time").otherwise(name)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, or return null if it is empty, malformed or out of range."""
    if data_type == "string":
        return F.when(text != "", text)
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def infer_type_bit(text: Column) -> Column:
    """Return the bit flag of the narrowest type that fits ``text``, or 0 if it is null or empty."""
    type_bit = F.when(F.coalesce(text, F.lit("")) == "", 0)
    for data_type, bit in _TYPE_BITS.items():
        type_bit = type_bit.when(parse_value(text, data_type).isNotNull(), bit)
    return type_bit


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest common type, given the ``bit_or`` of ``infer_type_bit`` results."""
    return (
        F.when(type_mask == _TYPE_BITS["int"], "int")
        .when(
            type_mask.between(_TYPE_BITS["bigint"], _TYPE_BITS["double"] - 1), "bigint"
        )
        .when(
            type_mask.between(_TYPE_BITS["double"], _TYPE_BITS["timestamp_ntz"] - 1),
            "double",
        )
        .when(type_mask == _TYPE_BITS["timestamp_ntz"], "timestamp_ntz")
        .otherwise("string")
    )
