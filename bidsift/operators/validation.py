"""Data quality checks that run before feature engineering."""

from pyspark.sql import DataFrame

from bidsift.errors import InputError
from bidsift.functions.sql import add_pushdown_barrier, with_columns
from bidsift.operators.enrichment import (
    OCTETS,
    with_address_features,
    with_url_features,
)
from bidsift.operators.lookup import Lookup, attach

REQUEST_ERROR_CONDITIONS = {
    "bad_ip": " OR ".join(f"{octet} IS NULL" for octet in OCTETS),
    "null_url": "url IS NULL",
    "dotless_host": "url IS NOT NULL AND base_path IS NULL",
    "null_keywords": "keywords IS NULL",
}
LABEL_ERROR_CONDITIONS = {
    "null_label": "is_hcp IS NULL",
    "unmatched_code": "taxonomy IS NOT NULL AND code IS NULL",
}


def require_unique_key(table: DataFrame, key: str, name: str) -> None:
    """Raise `InputError` if the key column contains nulls or duplicates."""
    invalid_keys = (
        table.groupBy(key).count().filter(f"{key} IS NULL OR count > 1").take(3)
    )
    if invalid_keys:
        examples = ", ".join(
            f"{value} ({n_rows} rows)" for value, n_rows in invalid_keys
        )
        raise InputError(f"{name} has a null or repeated {key}, for example {examples}")


def faulty_requests(
    requests: DataFrame, code_lookup: Lookup | None = None
) -> DataFrame:
    """Return invalid requests with their failed checks in `faults`. Also validate labels if `code_lookup` is given."""
    df = with_url_features(with_address_features(requests))
    checks = REQUEST_ERROR_CONDITIONS
    if code_lookup:
        df, checks = (
            attach(df, code_lookup),
            REQUEST_ERROR_CONDITIONS | LABEL_ERROR_CONDITIONS,
        )
    error_arrays = ", ".join(
        f"if({condition}, array('{error}'), array())"
        for error, condition in checks.items()
    )
    checked_df = add_pushdown_barrier(
        with_columns(df, faults=f"concat({error_arrays})"), "faults"
    )
    return checked_df.filter("size(faults) > 0").select(*requests.columns, "faults")
