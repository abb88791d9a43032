"""Unicode-aware text helpers. Spark's own `trim` only removes plain spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches characters with the Unicode White_Space property, which excludes zero-width characters.
SPACE_PATTERN = r"\p{IsWhite_Space}"
_NON_SPACE_PATTERN = r"\P{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_extract(
        text, f"(?s){_NON_SPACE_PATTERN}(?:.*{_NON_SPACE_PATTERN})?", 0
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space."""
    return F.regexp_replace(text, f"{SPACE_PATTERN}+", " ")


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC so that decomposed and precomposed characters compare equal."""
    # Spark has no built-in for this, but bundles ICU for collation support. False selects NFC rather than NFKC.
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(text.isNotNull(), normalized)


def folded(text: Column) -> Column:
    """Normalize text for matching: apply NFC, lowercase, drop invisible characters, trim and collapse whitespace."""
    return collapse_whitespace(
        strip(F.regexp_replace(F.lower(normalize_nfc(text)), r"\p{Cf}", ""))
    )


def extract_words(text: Column, pattern: str = r"[\p{L}\p{N}]+") -> Column:
    """Tokenize text into lowercase words, in order. By default, a word is a maximal run of letters and digits."""
    return F.regexp_extract_all(F.lower(normalize_nfc(text)), F.lit(pattern), 0)
