"""Column-expression helpers. Everything here returns a ``Column`` evaluated JVM-side."""

from loomframe.functions.parsing import (
    array_match,
    grouped_number,
    map_value,
    blank_to_null,
    decade_label,
    list_literal,
    nan_to_null,
    present_text,
    strict_iso_date,
    to_bigint_trunc,
    to_double,
    to_int_trunc,
)

__all__ = [
    "array_match", "grouped_number", "map_value",
    "blank_to_null", "decade_label", "list_literal", "nan_to_null", "present_text",
    "strict_iso_date", "to_bigint_trunc", "to_double", "to_int_trunc",
]
