"""String expressions for trimming, name normalization and industry lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
)

from sectorpulse.functions.columns import ColumnOrName, to_column

ASCII_WHITE_SPACE = " \t\n\r\f\v"
INDUSTRY_SEPARATOR = ";"


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace. Non-breaking spaces count as content and are preserved."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor empty. The result is never null, so it is safe to negate."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def normalize_company_name(name: ColumnOrName) -> Column:
    """Lowercase a company name and keep only letters and digits. Accented letters are preserved."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "")


def split_industries(text: ColumnOrName) -> Column:
    """Split a delimited industry list into trimmed, non-empty, distinct values, in first-seen order."""
    industries = transform(split(null_to_empty(text), INDUSTRY_SEPARATOR), trimmed)
    return array_distinct(array_remove(industries, ""))


def distinct_industries(industries: ColumnOrName) -> Column:
    """Return the distinct non-empty values of an industry array, or an empty array for null."""
    return coalesce(array_except(industries, array(lit(""), lit(None))), array())


def concat_industries(industries: ColumnOrName) -> Column:
    """Join the non-null values of an industry array into a delimited string. A null array gives ''."""
    return concat_ws(INDUSTRY_SEPARATOR, industries)
