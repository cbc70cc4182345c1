"""Release date parsing and title variant generation for catalog entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodreel.functions.text import trim_whitespace
from moodreel.functions.values import let

MONTHS = "January February March April May June July August September October November December".split()

_MONTH = f"(?:{'|'.join(MONTHS)})"
_DAY = r"\d{1,2}"
_YEAR = r"\d{4}"
_SPACE = r"[ \xa0]"
# Supported date formats, longest first.
_DATE_FORMS = (
    f"{_MONTH}{_SPACE}{_DAY},{_SPACE}{_YEAR}",
    f"{_DAY}{_SPACE}{_MONTH}{_SPACE}{_YEAR}",
    rf"{_YEAR}-\d\d-{_DAY}",
    f"{_MONTH}{_SPACE}{_YEAR}",
    f"{_MONTH}{_SPACE}{_DAY}",
)
_DATE_PHRASE = (
    rf"(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(_DATE_FORMS)})(?![\p{{L}}\p{{Nd}}])"
)

# Title suffixes found on source pages: footnote markers such as [12], and parenthetical notes.
_FOOTNOTES = r"\[[^)]*\]"
_PARENTHETICALS = r"\([^)]*\)"


def extract_first_year(text: Column) -> Column:
    """Extract the first four-digit number from the text, or return null if there is none."""
    return F.regexp_extract(text, rf"(?<!\d){_YEAR}(?!\d)", 0).try_cast("int")


def parse_release_date(text: Column, default_year: Column) -> Column:
    """Parse the first date in the text, returning null if it is invalid or no year is available.

    The day defaults to 1 and the year to `default_year`. If no date matches, return January 1 of `default_year`.
    """

    def to_date(date_text: Column) -> Column:
        named_month = F.array_position(
            F.lit(MONTHS), F.regexp_substr(date_text, F.lit(_MONTH))
        )
        numeric_month = F.regexp_extract(date_text, r"-(\d\d)-", 1).try_cast("int")
        year = F.coalesce(extract_first_year(date_text), default_year)
        month = F.coalesce(named_month, numeric_month, F.lit(1))
        day = F.coalesce(
            F.regexp_extract(date_text, rf"(?<!\d){_DAY}(?![\d-])", 0).try_cast("int"),
            F.lit(1),
        )
        return F.when(
            year > 0, F.format_string("%04d-%d-%d", year, month, day).try_cast("date")
        )

    return let(F.regexp_extract(text, _DATE_PHRASE, 0), to_date)


def title_variants(title: Column) -> Column:
    """Return distinct search variants in order: the title, without footnotes, then also without parentheticals."""
    without_footnotes = trim_whitespace(F.regexp_replace(title, _FOOTNOTES, ""))
    without_parentheticals = trim_whitespace(
        F.regexp_replace(without_footnotes, _PARENTHETICALS, "")
    )
    return F.array_distinct(F.array(title, without_footnotes, without_parentheticals))
