"""Expressions that parse URL components following RFC 3986, appendix B.

Spark's `parse_url` rejects the malformed URLs that are common in request logs. These expressions do no
validation or decoding, and return an empty string for a missing component. All except `clean_url` and
`count_digits` expect a cleaned URL.
"""

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+"


def clean_url(url: str) -> str:
    """Remove characters that browsers ignore: leading spaces and control characters, and all tabs and line breaks."""
    trimmed = (
        rf"if(ascii({url}) > 32, {url}, regexp_replace({url}, r'^[\x00-\x20]+', ''))"
    )
    return rf"replace(replace(replace({trimmed}, '\t'), '\r'), '\n')"


def scheme(url: str) -> str:
    """Extract the scheme in lowercase."""
    return f"lower(regexp_extract({url}, '^({_SCHEME_PATTERN}):', 1))"


def extract_authority(url: str) -> str:
    """Extract the authority: the host plus any user info and port."""
    return f"regexp_extract({url}, '^(?:{_SCHEME_PATTERN}:)?//([^/?#]*)', 1)"


def path(url: str) -> str:
    """Extract the path, excluding the query string and fragment."""
    return f"regexp_extract({url}, '^(?:{_SCHEME_PATTERN}:)?(?://[^/?#]*)?([^?#]*)', 1)"


def has_text_after(text: str, separator: str) -> str:
    """Check whether any text follows the first occurrence of a single-character separator."""
    return f"(instr({text}, '{separator}') BETWEEN 1 AND length({text}) - 1)"


def count_character(text: str, character: str) -> str:
    """Count the occurrences of an ASCII character."""
    return f"(octet_length({text}) - octet_length(replace({text}, '{character}', '')))"


def count_digits(text: str) -> str:
    """Count Unicode decimal digits and the three Latin-1 superscript digits."""
    return rf"length(regexp_replace({text}, r'[^\p{{Nd}}¹²³]+', ''))"
