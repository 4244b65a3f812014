"""Stateless features derived from individual requests."""

from pyspark.sql import DataFrame

from bidsift.constants import UNKNOWN
from bidsift.functions import address, fields, url
from bidsift.functions.sql import add_codegen_barrier, with_columns
from bidsift.operators.agents import AgentFeatures
from bidsift.operators.labels import fill_missing_user

OCTETS = ("ip1", "ip2", "ip3", "ip4")
ADDRESS_FEATURES = (*OCTETS, "ip_class")

# Downstream consumers of the feature tables depend on these column names.
_URL_FEATURES = {
    "le": "length(url)",
    "sch": url.scheme("_url"),
    "dig": url.count_digits("url"),
    "is_query": url.has_text_after("substring_index(_url, '#', 1)", "?"),
    "is_param": url.has_text_after("substring_index(_path, '/', -1)", ";"),
    "is_frag": url.has_text_after("_url", "#"),
    "host_len": "length(_authority)",
    "no_of_prd": url.count_character("url", "."),
    "no_of_subd": url.count_character("_path", "/") + " + 1",
    "base_path": "if(contains(_authority, '.'), split_part(_authority, '.', -2), NULL)",
    "end_path": "substring_index(_authority, '.', -1)",
    "is_www": "substring_index(_authority, '.', 1) = 'www'",
    "no_of_dash": url.count_character("url", "-"),
    "has_home": "contains(url, 'home')",
}
URL_FEATURES = tuple(_URL_FEATURES)


def with_address_features(requests_df: DataFrame) -> DataFrame:
    """Add the four octets of `bidrequestip` and its address class."""
    octets = {
        name: address.extract_octet("bidrequestip", position)
        for position, name in enumerate(OCTETS, 1)
    }
    return with_columns(
        with_columns(requests_df, **octets), ip_class=address.address_class("ip1")
    )


def with_url_features(requests_df: DataFrame) -> DataFrame:
    """Add the lexical `URL_FEATURES`; a null URL gives nulls.

    `le` is the length, `dig`, `no_of_prd` and `no_of_dash` count digits, dots and hyphens, and
    `no_of_subd` counts path segments. `base_path` and `end_path` are the last two labels of the
    host, so `base_path` identifies the site.
    """
    cleaned_df = with_columns(requests_df, _url=url.clean_url("url"))
    parsed_df = with_columns(
        cleaned_df, _authority=url.extract_authority("_url"), _path=url.path("_url")
    )
    return with_columns(parsed_df, **_URL_FEATURES).drop("_url", "_authority", "_path")


def with_site(requests_df: DataFrame) -> DataFrame:
    """Add only the site column, `base_path`, defaulting to 'Unknown' when the URL has no site."""
    return (
        with_url_features(requests_df)
        .select(*requests_df.columns, "base_path")
        .fillna({"base_path": UNKNOWN})
    )


def with_postal_code(requests_df: DataFrame) -> DataFrame:
    """Normalise `userzipcode`."""
    return with_columns(requests_df, userzipcode=fields.normalize_zip("userzipcode"))


def with_normalized_keywords(requests_df: DataFrame) -> DataFrame:
    """Replace the pipe delimiters in `keywords` with spaces."""
    return with_columns(requests_df, keywords=fields.normalize_keywords("keywords"))


def with_encoder_inputs(requests_df: DataFrame) -> DataFrame:
    """Derive only the encoder inputs from raw requests: postal code, octets and site."""
    return with_site(with_address_features(with_postal_code(requests_df)))


def enrich(requests_df: DataFrame, agent_features: AgentFeatures) -> DataFrame:
    """Fill missing users, normalise the keywords and add all IP address, user-agent and URL features.

    `agent_features` is the result of `AgentRules.describe` for these requests.
    """
    with_agents_df = add_codegen_barrier(
        agent_features.add_to(with_normalized_keywords(fill_missing_user(requests_df)))
    )
    return with_url_features(with_address_features(with_agents_df))
