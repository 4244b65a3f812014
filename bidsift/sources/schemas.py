"""Schema definitions for the input tables and result files."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_REQUEST_COLUMNS = {
    "id": _LONG,
    "devicetype": _TEXT,
    "platform_id": _LONG,
    "bidrequestip": _TEXT,
    "userplatformuid": _TEXT,
    "usercity": _TEXT,
    "userzipcode": _TEXT,
    "useragent": _TEXT,
    "platformtype": _TEXT,
    "channeltype": _TEXT,
    "url": _TEXT,
    "keywords": _TEXT,
}

SCORING_REQUESTS = _build_schema(**_REQUEST_COLUMNS)
BID_REQUESTS = _build_schema(**_REQUEST_COLUMNS, taxonomy=_TEXT, is_hcp=_INT)
SPECIALTIES = _build_schema(code=_TEXT, classification=_TEXT)
AGENT_RULES = _build_schema(
    facet=_TEXT, priority=_INT, pattern=_TEXT, family=_TEXT, brand=_TEXT, model=_TEXT
)
REQUEST_CSV_LINES = _build_schema(
    line_id=_LONG,
    file_name=_TEXT,
    exported_at=TimestampType(),
    line_no=_INT,
    line_bytes=BinaryType(),
)
AUDIT_REQUESTS = _build_schema(
    id=_LONG, userplatformuid=_TEXT, cv_fold=_INT, is_hcp=_INT, true_specialty=_TEXT
)
HCP_SCORES = _build_schema(id=_LONG, model=_TEXT, p_hcp=_DOUBLE, margin=_DOUBLE)
SPECIALTY_SCORES = _build_schema(
    id=_LONG, model=_TEXT, specialty=_TEXT, probability=_DOUBLE
)

BINARY_RESULT = _build_schema(id=_LONG, is_hcp=_INT)
FINAL_RESULT = _build_schema(id=_LONG, is_hcp=_INT, taxonomy=_TEXT)

TABLES = {
    "bid_requests": BID_REQUESTS,
    "scoring_requests": SCORING_REQUESTS,
    "request_csv_lines": REQUEST_CSV_LINES,
    "specialties": SPECIALTIES,
    "agent_rules": AGENT_RULES,
    "audit_requests": AUDIT_REQUESTS,
    "hcp_scores": HCP_SCORES,
    "specialty_scores": SPECIALTY_SCORES,
}
