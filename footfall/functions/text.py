"""Text and URL expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes use one lookup table for listed characters, but test ranges like A-Z sequentially.
_LETTER = f"[{string.ascii_letters}]"
_SCHEME_CHAR = f"[{string.ascii_letters}{string.digits}+.-]"
_LABEL_CHAR = f"[{string.ascii_letters}{string.digits}_-]"
# An optional scheme and userinfo, then a dotted ASCII host. The quantifiers are possessive so that
# a host with thousands of labels cannot overflow the regex stack, and \z is used because Java's $
# also matches before a trailing newline.
_HOST_PATTERN = (
    rf"^(?:{_LETTER}{_SCHEME_CHAR}*+://|//)?(?:[^/?#@]*+@)?"
    rf"({_LABEL_CHAR}++(?:[.]{_LABEL_CHAR}++)++)(?:[:/?#]|\z)"
)
_HOME_PAGE_PATTERN = r"^https?://[^/]+/?\z"
_TERM_SEPARATORS = "[ \t\n\r\N{NO-BREAK SPACE}]+"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Normalize a tag for storage by trimming spaces (not tabs) and lowercasing ASCII letters."""
    return lower_ascii(F.trim(text))


def url_host(address: Column | str) -> Column:
    """Extract a URL's host without userinfo or port, preserving case; '' if there is none."""
    return F.regexp_extract(address, _HOST_PATTERN, 1)


def normalize_domain(domain: Column | str) -> Column:
    """Lowercase a domain's ASCII letters and strip one leading 'www.'."""
    return F.regexp_replace(lower_ascii(domain), r"^www\.", "")


def page_of(address: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(address, "?", 1), "#", 1)


def extract_url_parameter(address: Column | str, name: str) -> Column:
    """Extract a query parameter's first value without decoding it; ``name`` is case-insensitive."""
    query = F.regexp_extract(address, r"^[^?#]*+\?([^#]*)", 1)
    return F.regexp_extract(query, f"(?:^|&)(?i:{name})=([^&]*)", 1)


def decode_form_value(value: Column) -> Column:
    """Replace '+' with a space, and decode percent escapes if they are all valid UTF-8."""
    with_spaces = F.translate(value, "+", " ")
    # Spark decodes invalid bytes as U+FFFD, so mask any U+FFFD already in the value first.
    trial_decoded = F.try_url_decode(
        F.regexp_replace(with_spaces, "(?i)%EF%BF%BD|\ufffd", "?")
    )
    is_valid = ~with_spaces.rlike("%(?![0-9A-Fa-f]{2})") & ~trial_decoded.contains(
        "\ufffd"
    )
    return F.when(is_valid, F.try_url_decode(with_spaces)).otherwise(with_spaces)


def is_home_page(page: Column | str) -> Column:
    """Return whether a page is the root of a website."""
    return F.rlike(page, F.lit(_HOME_PAGE_PATTERN))


def terms_of(phrase: Column | str) -> Column:
    """Split a phrase into distinct terms, using Unicode lowercasing."""
    return F.array_distinct(
        F.array_remove(F.split(F.lower(phrase), _TERM_SEPARATORS), "")
    )
