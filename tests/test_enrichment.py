"""Tests for row-level features against worked examples and the standard library's URL parser."""

from urllib.parse import urlparse

from hypothesis import given, settings
from hypothesis import strategies as st

from bidsift.functions import address, fields
from bidsift.functions.sql import with_columns
from bidsift.operators import agents
from bidsift.operators.agents import AGENT_FEATURES, AgentRule, AgentRules
from bidsift.operators.common_agents import COMMON_AGENT_RULES
from bidsift.operators.enrichment import (
    ADDRESS_FEATURES,
    URL_FEATURES,
    with_address_features,
    with_url_features,
)
from tests.support import collect_by_id, get_physical_plan, requests


def test_ip_class_boundaries(spark):
    first_octets = [0, 1, 127, 128, 191, 192, 223, 224, 239, 240, 255, 256]
    df = with_address_features(
        requests(spark, bidrequestip=[f"{octet}.0.0.1" for octet in first_octets])
    )
    assert "".join(collect_by_id(df, "ip_class")) == "IAABBCCDDEEI"


def test_only_unparseable_octets_are_null(spark):
    df = with_address_features(
        requests(spark, bidrequestip=["10.2.3", "::1", None, " +1 .x.300.04"])
    )
    invalid = (None, None, None, None, "I")
    assert collect_by_id(df, *ADDRESS_FEATURES) == [
        (10, 2, 3, None, "A"),
        invalid,
        invalid,
        (1, None, 300, 4, "A"),
    ]


def test_network_scope_detects_private_ranges(spark):
    private = ["10", "169.254.0.1", "172.16.0.1", "172.31.0.1", "192.168.0.1"]
    public = ["172.15.0.1", "172.32.0.1", "127.0.0.1", "172", None]
    df = with_address_features(requests(spark, bidrequestip=private + public))
    scope_df = with_columns(df, scope=address.network_scope("ip1", "ip2"))
    assert collect_by_id(scope_df, "scope") == ["Private"] * 5 + ["Public"] * 5


def test_url_features_match_worked_examples(spark):
    expected = {
        "https://www.my-site.test/home/a1?x=2#top": (
            40,
            "https",
            2,
            1,
            0,
            1,
            16,
            2,
            3,
            "my-site",
            "test",
            1,
            1,
            1,
        ),
        "HTTP://news.site.co.test:8080": (
            29,
            "http",
            4,
            0,
            0,
            0,
            22,
            3,
            1,
            "co",
            "test:8080",
            0,
            0,
            0,
        ),
        "https://a.test/p;v=1/Home?#": (
            27,
            "https",
            1,
            0,
            0,
            0,
            6,
            1,
            3,
            "a",
            "test",
            0,
            0,
            0,
        ),
        "localhost/x": (11, "", 0, 0, 0, 0, 0, 0, 2, None, "", 0, 0, 0),
        None: (None,) * 14,
    }
    assert collect_by_id(
        with_url_features(requests(spark, url=list(expected))), *URL_FEATURES
    ) == list(expected.values())


_URL_PARTS = st.sampled_from([*"/?#;.-@ \t\né1", "//", "www", "a"])
_URL_PREFIXES = st.sampled_from(["", " HTTP://", "https:"])
_URLS = st.builds(
    lambda prefix, parts: prefix + "".join(parts), _URL_PREFIXES, st.lists(_URL_PARTS)
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(_URLS, min_size=60, max_size=80))
def test_url_components_match_urlparse(spark, urls):
    df = with_url_features(requests(spark, url=urls))
    assert collect_by_id(
        df, "sch", "host_len", "is_query", "is_param", "is_frag", "no_of_subd"
    ) == [
        (
            p.scheme,
            len(p.netloc),
            bool(p.query),
            bool(p.params),
            bool(p.fragment),
            p.path.count("/") + 1,
        )
        for p in map(urlparse, urls)
    ]


def test_field_normalization(spark):
    df = requests(
        spark,
        userzipcode=["10001.0", "02139", ".0", None],
        usercity=["[]", "", "a[]", "O'Hare\\"],
    )
    normalized_df = with_columns(
        df,
        postal=fields.normalize_zip("userzipcode"),
        filled=fields.blank_to_null("usercity"),
        bucket=fields.bucket_by_list("usercity", ["O'Hare\\"]),
    )
    assert collect_by_id(normalized_df, "postal") == ["10001", "02139", "", "Unknown"]
    assert collect_by_id(normalized_df, "filled") == [None, None, "a", "O'Hare\\"]
    assert collect_by_id(normalized_df, "bucket") == [
        "Others",
        "Others",
        "Others",
        "O'Hare\\",
    ]


def test_built_in_rules_parse_common_user_agents(spark):
    engine = "AppleWebKit/537.36 (KHTML, like Gecko)"
    user_agents = [
        f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {engine} Chrome/110.0.0.0 Safari/537.36",
        f"Mozilla/5.0 (iPhone; CPU iPhone OS 16_3 like Mac OS X) {engine} Version/16.3 Mobile/15E148 Safari/604.1",
        f"Mozilla/5.0 (Linux; Android 13; SM-G991B) {engine} Chrome/110.0.0.0 Mobile Safari/537.36",
        "Mozilla/5.0 (X11; Linux x86_64; rv:109.0) Gecko/20100101 Firefox/110.0",
        "Googlebot/2.1",
        None,
    ]
    df = requests(spark, useragent=user_agents)
    assert collect_by_id(
        COMMON_AGENT_RULES.describe(df).add_to(df), *AGENT_FEATURES
    ) == [
        (None, "Other", None, "Windows", "Chrome"),
        ("Apple", "iPhone", "iPhone", "iOS", "Mobile Safari"),
        ("Samsung", "Samsung SM-G991B", "SM-G991B", "Android", "Chrome Mobile"),
        (None, "Other", None, "Linux", "Firefox"),
        ("Spider", "Spider", "Desktop", "Other", "Googlebot"),
        (None, "Other", None, "Other", "Other"),
    ]


def test_rare_user_agents_are_parsed_inline_above_broadcast_limit(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.bidsift.broadcastBytes", "2000")
    monkeypatch.setattr(agents, "MAX_LISTED_AGENTS", 10)
    versions = [0] * 100 + list(range(1, 200))
    df = requests(session, useragent=[f"Quarzo/{version}" for version in versions])

    agent_lookup = AgentRules([AgentRule("browser", 1, "/([0-9]+)", "v$1")]).describe(
        df
    )
    assert agent_lookup.listed.table.count() == 1
    assert "hashpartitioning" not in get_physical_plan(agent_lookup.add_to(df))
    assert collect_by_id(agent_lookup.add_to(df), "ua") == [
        f"v{version}" for version in versions
    ]
