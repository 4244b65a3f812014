"""DuckDB SQL equivalents of the single-step queries."""

from bidsift.queries.encodings_sql import (
    ALL_REQUESTS,
    CE_COLUMNS,
    ENCODED_COLUMNS,
    with_encodings,
)
from bidsift.queries.enrichment_sql import (
    PLATFORM_TYPE,
    POSTAL_CODE,
    with_address,
    with_agent,
    with_levels,
)
from bidsift.queries.keywords_sql import TFIDF
from bidsift.queries.labels_sql import (
    LABEL_REPAIR_REPORT,
    LABELLED_REQUESTS,
    REPAIRED_REQUESTS,
)
from bidsift.queries.score_logs_sql import CONSENSUS_FLAGS
from bidsift.queries.splits_sql import SPLIT_REQUESTS
from bidsift.sources.schemas import BID_REQUESTS

SCAN_PARQUET = "FROM bid_requests"
SINK_PARQUET = "FROM bid_requests"
SINK_CSV = f"SELECT id, is_h AS is_hcp, tax1 AS taxonomy FROM ({REPAIRED_REQUESTS})"
SELECT_COLUMNS = "SELECT * EXCLUDE (taxonomy, is_hcp) FROM bid_requests"
RENAME_COLUMNS = f"SELECT {', '.join(f'{name} AS {name.upper()}' for name in BID_REQUESTS.names)} FROM bid_requests"
DROP_UNLABELLED = LABELLED_REQUESTS

FILL_CONSTANT = f"""
SELECT id, coalesce(userplatformuid, 'Unidentified') AS userplatformuid, coalesce(useragent, ' ') AS useragent,
       userzipcode, coalesce(device_brand, 'Unknown') AS device_brand, device_family,
       coalesce(device_model, 'Unknown') AS device_model, os, ua, base_path
FROM ({with_agent(with_levels("FROM bid_requests"))})
"""

LOOKUP_JOIN = "SELECT id, taxonomy, code, classification FROM bid_requests LEFT JOIN specialties ON taxonomy = code"

_USER_COUNTS = f"""
SELECT userplatformuid, count(*) FILTER (is_hcp = 1) AS n_positive, count(*) FILTER (is_hcp = 0) AS n_negative,
       max(is_hcp) AS is_h
FROM ({LABELLED_REQUESTS}) WHERE userplatformuid <> 'Unidentified' GROUP BY ALL
"""

GROUP_MAX = f"SELECT userplatformuid, is_h FROM ({_USER_COUNTS})"

JOIN_GROUP_STAT = f"""
SELECT id, userplatformuid, n_positive, n_negative, is_h
FROM ({LABELLED_REQUESTS}) LEFT JOIN ({_USER_COUNTS}) USING (userplatformuid)
"""

DERIVE_CLASS_LABEL = f"SELECT id, raw_class FROM ({REPAIRED_REQUESTS})"

EXCLUDE_VALUES = f"""
SELECT id, taxonomy_pred FROM ({REPAIRED_REQUESTS})
WHERE taxonomy_pred IS NULL OR taxonomy_pred NOT IN ('Not Doctor', 'Unknown')
"""

VALUE_COUNTS = f"SELECT tax1, count(*) AS n_rows FROM ({REPAIRED_REQUESTS}) WHERE tax1 IS NOT NULL GROUP BY ALL"

COLUMN_MODE = f"""
SELECT first(devicetype ORDER BY n DESC, devicetype) AS devicetype, coalesce(max(n), 0) AS n_rows
FROM (SELECT devicetype, count(*) AS n FROM ({LABELLED_REQUESTS}) WHERE devicetype IS NOT NULL GROUP BY ALL)
"""

NULL_COUNT = f"SELECT n_null_class FROM ({LABEL_REPAIR_REPORT})"
DISTINCT_COUNT = f"SELECT n_classes FROM ({LABEL_REPAIR_REPORT})"

TABLE_SHAPE = """
SELECT 'bid_requests' AS source, count(*) AS n_rows, 14 AS n_columns FROM bid_requests
UNION ALL SELECT 'scoring_requests', count(*), 12 FROM scoring_requests
"""

IP_OCTETS = f"SELECT id, bidrequestip, ip1, ip2, ip3, ip4 FROM ({with_address('FROM bid_requests')})"
IP_CLASS = (
    f"SELECT id, bidrequestip, ip_class FROM ({with_address('FROM bid_requests')})"
)
NORMALIZE_KEYWORDS = (
    "SELECT id, keywords, replace(keywords, '|', ' ') AS normalized FROM bid_requests"
)
NORMALIZE_ZIP = f"SELECT id, userzipcode, {POSTAL_CODE} AS normalized FROM bid_requests"
BUCKET_BY_LIST = (
    f"SELECT id, platformtype, {PLATFORM_TYPE} AS platformtype_top FROM bid_requests"
)

BLANK_TO_NULL = """
SELECT id, userplatformuid, nullif(replace(userplatformuid, '[]', ''), '') AS normalized FROM bid_requests
"""

ALIGN_FEATURES = f"""
SELECT id, {", ".join(ENCODED_COLUMNS)}, {CE_COLUMNS} FROM ({with_encodings(with_levels(ALL_REQUESTS))}) WHERE NOT fitted
"""

JOIN_FEATURE_BLOCK = f"""
SELECT id, keywords, coalesce(string_agg(term, ' ' ORDER BY term), '') AS terms
FROM scoring_requests LEFT JOIN (FROM ({TFIDF}) WHERE dataset = 'scoring') USING (id) GROUP BY id, keywords
"""

UNION_ALL = (
    f"SELECT dataset, id, userplatformuid FROM ({SPLIT_REQUESTS}) WHERE is_hcp = 1"
)
ATTACH_ENTITY = f"SELECT id, prediction_label, userplatformuid FROM ({CONSENSUS_FLAGS}) JOIN audit_requests USING (id)"
EXCLUDE_KEYS = f"FROM audit_requests ANTI JOIN (FROM ({CONSENSUS_FLAGS}) WHERE prediction_label = 0) USING (id)"
