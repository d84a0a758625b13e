"""Strict CSV field splitting and type casting.

Spark's CSV reader silently skips empty lines, treats a wrong field count like a type error, and accepts
`NaN` as a number. Ingestion that must account for every line reads plain text and uses these functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from staymart.functions.dates import parse_event_time, parse_stay_date

# A quoted field extends to the closing quote or the end of the line; "" inside it is an escaped quote.
# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?'
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty fields. An empty line has zero fields."""
    stripped = F.when(
        line.contains('"'), F.regexp_replace(line, f"(?<![^,]){_QUOTED_PATTERN}", "")
    ).otherwise(line)
    delimiter_count = F.octet_length(stripped) - F.octet_length(
        F.replace(stripped, F.lit(","))
    )
    return F.when(line == "", 0).otherwise(delimiter_count + 1).cast("bigint")


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields. Lines without quotes use a plain split."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_PATTERN})?[^,]*+)")
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, r'^"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"')
    )
    return F.concat(unescaped, F.regexp_replace(field, f"^{_QUOTED_PATTERN}", ""))


def try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a string field to `data_type`, returning null for invalid values."""
    match data_type:
        case LongType():
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        case DoubleType():
            number = text.try_cast("double")
            return F.when(
                text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
            )
        case TimestampNTZType():
            return parse_event_time(text)
        case DateType():
            return parse_stay_date(text)
        case StringType():
            return text
    raise ValueError(f"no rule for reading {data_type.simpleString()} from CSV")
