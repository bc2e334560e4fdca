"""String normalisation for names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_CAPITALIZED_WORD_PATTERN = r"\A[A-Z][a-z]*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. `trim` removes only ASCII spaces."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def tidy(text: Column) -> Column:
    """Strip whitespace and title-case each run of letters: `o'neil 3rd` becomes `O'Neil 3Rd`.

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted before each
    run. Most names are already a single capitalised word and skip these steps.
    """
    spaced = F.regexp_replace(strip(text), r"\p{L}+", " $0")
    capitalised = F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
    return F.when(text.rlike(_CAPITALIZED_WORD_PATTERN), text).otherwise(capitalised)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join first and last name with a space, returning an empty string if both are null."""
    return strip(F.concat_ws(" ", first_name, last_name))


def equals_ignore_case(left: Column, right: Column) -> Column:
    """Compare two strings after upper-casing them, returning false if either is null."""
    return F.coalesce(F.upper(left) == F.upper(right), F.lit(False))
