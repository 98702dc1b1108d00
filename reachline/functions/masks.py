"""PII masking functions. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    locate,
    right,
    substring_index,
    when,
)


def mask_npi(value: Column) -> Column:
    """Mask an NPI as ten ``X`` characters followed by its last four characters."""
    return concat(lit("XXXXXXXXXX"), right(value, lit(4)))


def mask_email(value: Column) -> Column:
    """Mask an email as its first character, ``***``, and everything from the last ``@`` onward.

    Values with no ``@`` after the first character are not emails and are returned unchanged.
    """
    is_email = locate("@", value, 2) > 0
    masked = concat(left(value, lit(1)), lit("***@"), substring_index(value, "@", -1))
    return when(is_email, masked).otherwise(value)
