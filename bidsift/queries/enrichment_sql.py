"""DuckDB SQL equivalents of the row-level feature queries."""

from bidsift.queries.labels_sql import REPAIRED_REQUESTS

AGENT_COLUMNS = "device_brand, device_family, device_model, os, ua"
URL_COLUMNS = """le, sch, dig, is_query, is_param, is_frag, host_len, no_of_prd, no_of_subd, base_path, end_path,
    is_www, no_of_dash, has_home"""


def with_address(requests_sql: str) -> str:
    """Add the IP octet and address class columns to a query."""
    octet_exprs = ", ".join(
        f"try_cast(regexp_extract(string_split(bidrequestip, '.')[{n}], '^ *([+-]?[0-9]+) *$', 1) AS INT) AS ip{n}"
        for n in (1, 2, 3, 4)
    )
    return f"""
    SELECT *, CASE WHEN ip1 IS NULL OR ip1 < 1 OR ip1 > 255 THEN 'I' WHEN ip1 < 128 THEN 'A'
        WHEN ip1 < 192 THEN 'B' WHEN ip1 < 224 THEN 'C' WHEN ip1 < 240 THEN 'D' ELSE 'E' END AS ip_class
    FROM (SELECT *, {octet_exprs} FROM ({requests_sql}))
    """


def with_url(requests_sql: str) -> str:
    """Add the URL feature columns to a query."""
    return rf"""
    SELECT * EXCLUDE (part),
        length(url)::INT AS le,
        lower(part.scheme) AS sch,
        len(regexp_extract_all(url, '[\p{{Nd}}¹²³]'))::INT AS dig,
        part.query <> '' AS is_query,
        regexp_matches(part.path, ';[^/]+$') AS is_param,
        part.fragment <> '' AS is_frag,
        length(part.host)::INT AS host_len,
        len(regexp_extract_all(url, '[.]'))::INT AS no_of_prd,
        len(string_split(part.path, '/'))::INT AS no_of_subd,
        string_split(part.host, '.')[-2] AS base_path,
        string_split(part.host, '.')[-1] AS end_path,
        string_split(part.host, '.')[1] = 'www' AS is_www,
        len(regexp_extract_all(url, '-'))::INT AS no_of_dash,
        contains(url, 'home') AS has_home
    FROM (
        SELECT *, regexp_extract(
            regexp_replace(regexp_replace(url, '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g'),
            '^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$',
            ['scheme', 'host', 'path', 'query', 'fragment']) AS part
        FROM ({requests_sql})
    )
    """


def _best_matching_rules_sql(requests_sql: str) -> str:
    return f"""
    SELECT agent, agent_rules.*, regexp_extract(agent, '(?:' || pattern || ')()', 1) AS found
    FROM (SELECT DISTINCT coalesce(useragent, ' ') AS agent FROM ({requests_sql}))
    JOIN agent_rules ON regexp_matches(agent, pattern)
    QUALIFY priority = min(priority) OVER (PARTITION BY agent, facet)
    """


def with_agent(requests_sql: str) -> str:
    """Add the user agent feature columns to a query."""
    return f"""
    WITH given AS ({requests_sql}), winners AS ({_best_matching_rules_sql("FROM given")})
    SELECT given.*,
        replace(d.brand, '$1', d.found) AS device_brand,
        coalesce(replace(d.family, '$1', d.found), 'Other') AS device_family,
        replace(d.model, '$1', d.found) AS device_model,
        coalesce(replace(o.family, '$1', o.found), 'Other') AS os,
        coalesce(replace(b.family, '$1', b.found), 'Other') AS ua
    FROM given
    LEFT JOIN winners d ON d.agent = coalesce(useragent, ' ') AND d.facet = 'device'
    LEFT JOIN winners o ON o.agent = coalesce(useragent, ' ') AND o.facet = 'os'
    LEFT JOIN winners b ON b.agent = coalesce(useragent, ' ') AND b.facet = 'browser'
    """


def with_scoring_rows(labelled_sql: str) -> str:
    """Union a query with the scoring requests. The query must have a `dataset` column."""
    return f"FROM ({labelled_sql}) UNION ALL BY NAME SELECT 'scoring' AS dataset, * FROM scoring_requests"


IP_FEATURES = f"SELECT id, ip1, ip2, ip3, ip4, ip_class FROM ({with_address('FROM bid_requests')})"

IP_SCOPE = f"""
SELECT id, ip1, ip2, if(
    ip1 = 10 OR ip1 = 169 AND ip2 = 254 OR ip1 = 172 AND ip2 BETWEEN 16 AND 31 OR ip1 = 192 AND ip2 = 168,
    'Private', 'Public') AS ip_scope
FROM ({IP_FEATURES})
"""

ENRICH_USER_AGENT = (
    f"SELECT id, {AGENT_COLUMNS} FROM ({with_agent('FROM bid_requests')})"
)

AGENT_RULE_COVERAGE = f"""
WITH outcomes AS (
    SELECT facet, priority FROM agent_rules UNION ALL SELECT unnest(['device', 'os', 'browser']), NULL
), decided AS (
    SELECT agent, facet, priority
    FROM (SELECT coalesce(useragent, ' ') AS agent, unnest(['device', 'os', 'browser']) AS facet FROM bid_requests)
    LEFT JOIN ({_best_matching_rules_sql("FROM bid_requests")}) USING (agent, facet)
)
SELECT o.facet, o.priority, count(agent) AS n_requests, count(DISTINCT agent) AS n_agents
FROM outcomes o LEFT JOIN decided d ON o.facet = d.facet AND o.priority IS NOT DISTINCT FROM d.priority
GROUP BY ALL
"""

URL_FEATURES = f"SELECT id, {URL_COLUMNS} FROM ({with_url('FROM bid_requests')})"

POSTAL_CODE = "string_split(coalesce(userzipcode, 'Unknown'), '.')[1]"
PLATFORM_TYPE = "if(platformtype IN ('Online Medical Journal', 'Online Learning Portal'), platformtype, 'Others')"

NORMALIZE_REQUEST_FIELDS = f"""
SELECT id, coalesce(userplatformuid, 'Unidentified') AS userplatformuid, coalesce(useragent, ' ') AS useragent,
       {POSTAL_CODE} AS userzipcode, replace(keywords, '|', ' ') AS keywords, {PLATFORM_TYPE} AS platformtype_top
FROM bid_requests
"""

_BOTH_DATASETS = with_scoring_rows(
    f"SELECT 'labelled' AS dataset, * FROM ({REPAIRED_REQUESTS})"
)

ENRICH_REQUESTS = f"""
SELECT dataset, id, coalesce(userplatformuid, 'Unidentified') AS userplatformuid, is_h, tax1, taxonomy_pred,
       ip1, ip2, ip3, ip4, ip_class, {AGENT_COLUMNS}, {URL_COLUMNS}, replace(keywords, '|', ' ') AS keywords
FROM ({with_url(with_address(with_agent(_BOTH_DATASETS)))})
"""


def with_levels(requests_sql: str) -> str:
    """Add the IP address and URL feature columns to a query, filling a null site or postal code with 'Unknown'."""
    return f"""
    SELECT * REPLACE ({POSTAL_CODE} AS userzipcode, coalesce(base_path, 'Unknown') AS base_path)
    FROM ({with_url(with_address(requests_sql))})
    """
