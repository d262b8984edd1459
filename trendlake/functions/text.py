"""String column functions for region codes, file paths, tags and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from trendlake.schemas import HISTORY_SOURCE

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN_REGION = "unknown"
NO_TAGS = "[none]"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_region(region: Column) -> Column:
    """Trim and lowercase a region code to match the fact table. Null becomes ``UNKNOWN_REGION``."""
    already_normalized = when(region.rlike(r"\A[a-z]*+\z"), region)
    return coalesce(already_normalized, lower(strip(region)), lit(UNKNOWN_REGION))


def decode_path(path: Column) -> Column:
    """URL-decode a listed file path (percent escapes and plus signs), leaving malformed escapes unchanged."""
    return url_decode(regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25"))


def region_from_path(path: Column) -> Column:
    """Extract the first ``region=`` partition value from a path, defaulting to ``UNKNOWN_REGION``."""
    pattern = "(?:^|/)region=([^/]*)"
    return when(path.rlike(pattern), regexp_extract(path, pattern, 1)).otherwise(
        UNKNOWN_REGION
    )


def category_key(category_id: Column) -> Column:
    """Cast a category ID to string to match the dimension table's join key."""
    return category_id.cast("string")


def join_tags(tags: Column) -> Column:
    """Join a tag array into the raw log's comma-separated format, or return null if there are no tags."""
    return when(array_size(tags) > 0, array_join(tags, ","))


def tag_set(source: Column, tags: Column) -> Column:
    """Parse distinct lowercase tags from the ``a,b`` (API) or ``"a"|"b"`` (history) format."""
    text = lower(replace(coalesce(tags, lit("")), lit('"')))

    def split_and_trim(separator: str) -> Column:
        edge_char = rf"[^{separator}\p{{IsWhite_Space}}]"
        return regexp_extract_all(
            text, lit(f"{edge_char}(?:[^{separator}]*{edge_char})?"), lit(0)
        )

    parsed_tags = when(source == HISTORY_SOURCE, split_and_trim("|")).otherwise(
        split_and_trim(",")
    )
    return array_except(parsed_tags, array(lit(NO_TAGS)))


def words(text: Column) -> Column:
    """Tokenize text in any script into lowercase words, dropping URLs, numbers and punctuation."""
    cleaned_text = regexp_replace(lower(coalesce(text, lit(""))), r"https?://\S+", " ")
    return regexp_extract_all(cleaned_text, lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), lit(0))
