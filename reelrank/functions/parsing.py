"""Strict readings of text. Whatever does not fit gives null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Accepted spellings of a date, day first: the shape of the text and the format that reads it.
DATE_FORMATS = {
    r"^[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z": "d-MMM-yyyy",
    r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z": "d/M/yyyy",
}


def is_integer(text: str, kind: str = "bigint") -> str:
    """SQL for whether `text` is an optional sign and ASCII digits within the range of `kind`."""
    return f"({text} rlike r'{INTEGER_PATTERN}' and try_cast({text} as {kind}) is not null)"


def parse_field(text: str, kind: str) -> Column:
    """Read the SQL expression `text` as a `string`, `int` or `bigint`; empty text is null.

    A number must pass `is_integer`, which unlike a plain cast refuses surrounding spaces.
    """
    if kind == "string":
        return F.expr(f"if({text} = '', null, {text})")
    return F.expr(
        f"if({text} rlike r'{INTEGER_PATTERN}', try_cast({text} as {kind}), null)"
    )


def parse_year(date_text: str) -> Column:
    """The year of a real calendar date written like `7-Feb-1971` or `7/2/1971`."""
    text = f"trim({date_text})"
    readings = " ".join(
        f"when {text} rlike r'{shape}' then try_to_date({text}, '{layout}')"
        for shape, layout in DATE_FORMATS.items()
    )
    return F.expr(f"year(case {readings} end)")
