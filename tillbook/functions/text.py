"""Normalize and parse manually entered text. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted amount and date formats. Unlike `$`, `\z` rejects a trailing newline.
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean(text: str) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null."""
    return F.expr(f"nullif(trim({text}), '')")


def principal(name: Column | str) -> Column:
    """Trim and lowercase a user, role or login name for comparison; null if blank."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def parse_amount(text: str) -> Column:
    """Parse a plain decimal as money. Values like `1,250.00`, `2e4` and `0.125` become null."""
    return F.when(
        F.trim(text).rlike(AMOUNT_PATTERN), F.trim(text).try_cast("decimal(18,2)")
    )


def parse_day(text: str) -> Column:
    """Parse a date in strict `YYYY-MM-DD` format. Invalid dates become null."""
    return F.when(F.trim(text).rlike(DATE_PATTERN), F.trim(text).try_cast("date"))
