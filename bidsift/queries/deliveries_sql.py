"""DuckDB SQL equivalents of the ingestion and validation queries."""

from bidsift.queries.enrichment_sql import with_address, with_url
from bidsift.sources.schemas import BID_REQUESTS

_NUMBER_TYPES = {"id": "BIGINT", "platform_id": "BIGINT", "is_hcp": "INT"}
_CSV_RECORD_PATTERN = (
    "(?s)^" + ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(BID_REQUESTS)) + "$"
)

_UNQUOTED_COLUMNS = ", ".join(
    f"""if(raw.{name} ^@ '"', replace(raw.{name}[2:-2], '""', '"'), raw.{name}) AS {name}"""
    for name in BID_REQUESTS.names
)
_NULL_NORMALIZED_COLUMNS = ", ".join(
    f"if({name} IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan'), NULL, {name}) AS {name}"
    for name in BID_REQUESTS.names
)
_HAS_INVALID_NUMBER = " OR ".join(
    rf"NOT regexp_full_match({name}, '[0-9]{{1,18}}(\.0)?')" for name in _NUMBER_TYPES
)
_TYPED_COLUMNS = ", ".join(
    (
        f"try_cast(string_split({name}, '.')[1] AS {_NUMBER_TYPES[name]}) AS {name}"
        if name in _NUMBER_TYPES
        else name
    )
    for name in BID_REQUESTS.names
)

VALIDATED_LINES = f"""
WITH decoded AS (
    SELECT *, array_to_string([chr(('0x' || pair)::INT) FOR pair IN hex_pairs], '') AS line
    FROM (SELECT *, regexp_extract_all(hex(line_bytes), '..') AS hex_pairs FROM request_csv_lines)
), matched AS (
    SELECT *, regexp_extract(line, '{_CSV_RECORD_PATTERN}', {BID_REQUESTS.names}) AS raw FROM decoded
), fields AS (
    SELECT * REPLACE ({_NULL_NORMALIZED_COLUMNS}) FROM (SELECT *, {_UNQUOTED_COLUMNS} FROM matched)
)
SELECT line_id, file_name, exported_at, CASE
    WHEN line_no = 1 OR octet_length(line_bytes) = 0 THEN 'skipped'
    WHEN NOT regexp_matches(line, '{_CSV_RECORD_PATTERN}') THEN 'bad_shape'
    WHEN id IS NULL OR {_HAS_INVALID_NUMBER} OR try_cast(is_hcp AS DOUBLE) > 1 THEN 'bad_value'
    ELSE 'accepted'
END AS verdict, {_TYPED_COLUMNS}
FROM fields
"""

SCAN_CSV = f"SELECT * EXCLUDE (file_name, exported_at, verdict) FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'"

CSV_LOAD_REPORT = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
       count(*) FILTER (verdict = 'accepted') AS n_accepted,
       count(DISTINCT id) FILTER (verdict = 'accepted') AS n_ids,
       count(*) FILTER (verdict = 'accepted' AND is_hcp IS NULL) AS n_unlabelled
FROM ({VALIDATED_LINES}) GROUP BY file_name
"""

UPSERT_REQUEST_DELIVERIES = f"""
SELECT {", ".join(BID_REQUESTS.names)}, line_id, file_name FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) = 1
"""

_BOTH_SOURCES = """
SELECT 'bid_requests' AS source, * FROM bid_requests
UNION ALL BY NAME SELECT 'scoring_requests' AS source, * FROM scoring_requests
"""

VALIDATE_REQUESTS = f"""
WITH requests AS ({with_url(with_address(_BOTH_SOURCES))})
SELECT source, id, 'bad_ip' AS fault FROM requests WHERE ip1 IS NULL OR ip2 IS NULL OR ip3 IS NULL OR ip4 IS NULL
UNION ALL SELECT source, id, 'null_url' FROM requests WHERE url IS NULL
UNION ALL SELECT source, id, 'dotless_host' FROM requests WHERE url IS NOT NULL AND base_path IS NULL
UNION ALL SELECT source, id, 'null_keywords' FROM requests WHERE keywords IS NULL
UNION ALL SELECT source, id, 'null_label' FROM requests WHERE source = 'bid_requests' AND is_hcp IS NULL
UNION ALL SELECT source, id, 'unmatched_code' FROM requests ANTI JOIN specialties ON taxonomy = code
    WHERE taxonomy IS NOT NULL
"""
