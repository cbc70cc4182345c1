"""Text cleaning and tokenization."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Patterns removed from posts, in order: URLs, mentions, hashtags and the repost marker.
POST_NOISE_PATTERNS = (r"(?U)http\S+", r"@[A-Za-z0-9]+", r"#[A-Za-z0-9]+", r"RT")

# Token separators for posts. The apostrophe is excluded so that "don't" stays a single token.
POST_SEPARATORS = " \t\n" + string.punctuation.replace("'", "")


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of a regex, or of one of its capture groups, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def clean_post_text(text: Column, noise: Sequence[str] = POST_NOISE_PATTERNS) -> Column:
    """Remove the `noise` patterns from a post, then lowercase and trim it. Null is treated as an empty string."""
    cleaned = F.coalesce(text, F.lit(""))
    for pattern in noise:
        cleaned = F.regexp_replace(cleaned, pattern, "")
    return trim_whitespace(F.lower(cleaned))


def post_tokens(text: Column, separators: str = POST_SEPARATORS) -> Column:
    """Split text on the separator characters and return the non-empty tokens in order."""
    return find_all(text, f"[^{re.escape(separators)}]+")


def extract_words(text: Column) -> Column:
    """Extract words, defined as maximal runs of Unicode letters and decimal digits, in order."""
    return find_all(text, r"[\p{L}\p{Nd}]+")


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))
