"""Expressions that normalise free-text request fields."""

from collections.abc import Sequence

from bidsift.constants import OTHERS, UNKNOWN

# Platform types that are not bucketed into 'Others'.
MAIN_PLATFORM_TYPES = ("Online Medical Journal", "Online Learning Portal")


def normalize_zip(zip_code: str) -> str:
    """Strip the '.0' suffix that spreadsheets add to postal codes, and map null to 'Unknown'."""
    return f"substring_index(coalesce(CAST({zip_code} AS STRING), '{UNKNOWN}'), '.', 1)"


def normalize_keywords(keywords: str) -> str:
    """Replace the pipe delimiters between keyword phrases with spaces."""
    return f"replace({keywords}, '|', ' ')"


def keyword_terms(keywords: str) -> str:
    """Split keywords into lowercase tokens of two or more letters, numbers or underscores, keeping duplicates."""
    return rf"regexp_extract_all(lower({keywords}), r'[\p{{L}}\p{{N}}_]{{2,}}', 0)"


def bucket_by_list(
    level: str, allowed_levels: Sequence[str] = MAIN_PLATFORM_TYPES
) -> str:
    """Keep levels in `allowed_levels` and map all other values, including null, to 'Others'."""
    in_list = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for value in allowed_levels
    )
    return f"if({level} IN ({in_list}), {level}, '{OTHERS}')"


def blank_to_null(value: str) -> str:
    """Cast to string, remove any '[]' left by exported empty lists, and return null if the result is empty."""
    return f"nullif(replace(CAST({value} AS STRING), '[]', ''), '')"
