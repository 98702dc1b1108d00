"""SQL expression builders for parsing raw strings into typed values.

A plain cast is too permissive to detect malformed input: it accepts ``2026`` as a timestamp.
Values must therefore match the expected format first.
"""

_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z",
}


def is_malformed(text: str, data_type: str) -> str:
    """Build a null-safe predicate matching non-null text that does not parse as ``data_type``."""
    is_parsable = f"{text} RLIKE r'{_TYPE_PATTERNS[data_type]}' AND {cast_text(text, data_type)} IS NOT NULL"
    return f"({text} IS NOT NULL AND NOT ({is_parsable}))"


def cast_text(text: str, data_type: str) -> str:
    """Cast text to ``data_type``, yielding null if the cast fails."""
    return f"try_cast({text} AS {data_type})"
