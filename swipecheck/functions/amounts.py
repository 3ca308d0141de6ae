"""Money text to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipecheck.schemas import AMOUNT_TYPE

# A plain amount: optional minus, 1 to 16 ASCII digits, optional 1 or 2 decimals.
# \z anchors at the very end, so a trailing line break is not accepted.
AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def amount_ok(amount: Column | str) -> Column:
    """True when the text is a plain amount; false for null or anything else."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(c.rlike(AMOUNT_PATTERN), F.lit(False))


def amount_value(amount: Column | str) -> Column:
    """The exact decimal(18,2) value of a plain amount, else null."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.when(amount_ok(c), c.cast(AMOUNT_TYPE))
