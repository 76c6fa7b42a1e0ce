"""SQL expressions for parsing numbers and prices. Unparseable input yields null instead of an error."""

import math
from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
)

_DECIMAL_TEXT = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_TEXT = r"^ *+[+-]?\d++ *+\z"
_PLAIN_NUMERIC_FIELDS = r"^[-.\d]++(?:,[-.\d]++)*+\z"


def double(value: float) -> str:
    """Format an exact double literal. Spark SQL would parse a bare `12.5` as a decimal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def is_finite(number: str) -> str:
    """Check that a number is finite. False for infinities and for NaN, which Spark sorts above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite(number: str) -> str:
    """Return the number, or null if it is NaN or infinite."""
    # x % infinity is x when x is finite, and NaN otherwise.
    return f"nanvl({number} % double('inf'), null)"


def magnitude(number: str) -> str:
    """Bucket a number by magnitude. Each bucket spans a factor of at most 65,536; zero and null map to bucket 0.

    In a floating-point sum, a huge value absorbs smaller ones, and subtracting it doesn't restore the
    lost precision. Keeping a separate sum per bucket makes it safe to subtract a value later.
    """
    return f"nvl(int(round(log2(abs({number}) / 16) / 16)), 0)"


def is_plain_numeric(line: str) -> str:
    """Check that every comma-separated field is non-empty and contains only digits, dots and minus signs.

    A cast never misinterprets such a field, so one check per line lets the parsers skip per-field validation.
    """
    return f"({line} RLIKE r'{_PLAIN_NUMERIC_FIELDS}')"


def parse_number(text: str, plain: str = "false") -> str:
    """Parse a finite double, allowing an optional sign, fraction, exponent and surrounding spaces."""
    return finite(
        f"try_cast(if({plain} OR {text} RLIKE r'{_DECIMAL_TEXT}', {text}, null) AS double)"
    )


def parse_integer(text: str, sql_type: str = "bigint", plain: str = "false") -> str:
    """Parse an integer with an optional sign and surrounding spaces. Return null if it overflows `sql_type`."""
    return f"if({plain} OR {text} RLIKE r'{_INTEGER_TEXT}', try_cast({text} AS {sql_type}), null)"


def parse_price(text: str) -> str:
    """Parse a price such as `$1,200.00`, `$ 85` or `85.00`. Return null for other currencies."""
    return parse_number(f"replace(replace({text}, '$'), ',')")


def parse_as(text: str, data_type: DataType, plain: str = "false") -> str:
    """Parse the text as `data_type`. `plain` is an optional `is_plain_numeric` predicate for the source line."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DoubleType):
        return parse_number(text, plain)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString(), plain)
    return f"try_cast({text} AS {data_type.simpleString()})"


def missing_as_null(field: StructField) -> str:
    """Replace empty strings, NaN and infinities in a typed column with null."""
    if isinstance(field.dataType, StringType):
        return f"if({field.name} = '', null, {field.name})"
    if isinstance(field.dataType, DoubleType):
        return finite(field.name)
    return field.name


def weighted_sum(
    values: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> str:
    """Compute `intercept` plus the weighted sum of the values, adding from left to right."""
    terms = (
        f"{double(weight)} * {value}"
        for value, weight in zip(values, weights, strict=True)
    )
    return f"({' + '.join([double(intercept), *terms])})"
