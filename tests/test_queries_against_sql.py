"""Check that every query with reference SQL returns the same result as that SQL run in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from bidsift.queries.catalog import all_queries
from tests.support import assert_tables_equal, get_physical_plan, run_sql

QUERIES = all_queries()


def _find_reference_sql(query_name):
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), query_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}

# Together, these queries cover every lookup join and every bucketed window computation.
SCALE_SENSITIVE_QUERIES = (
    "assign_folds",
    "classification_metrics_specialty",
    "keyword_vocabulary",
    "m_estimate_encode_out_of_fold",
    "override_known_positives",
    "roc_curve_hcp",
    "roc_curve_specialty",
    "specialty_code_coverage",
    "specialty_summary",
    "split_by_user",
    "top_terms_by_specialty",
    "value_shares",
)

CASES = [
    *(
        (name, "spark", dir_fixture)
        for dir_fixture in ("sample_dir", "odd_dir", "empty_dir")
        for name in REFERENCE_SQL
    ),
    *((name, "cramped_spark", "odd_dir") for name in SCALE_SENSITIVE_QUERIES),
]


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since each spends most of its time in single-threaded query planning.

    Each future returns the result table and the physical plans of the result and all intermediate checkpoints and writes.
    """
    plans = {}

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            case_id = df.sparkSession.sparkContext.getLocalProperty("case")
            if not df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ):
                plans[case_id].append(get_physical_plan(df))
            return action(target, *args, **kwargs)

        return wrapper

    def run_case(case, session, input_dir):
        plans[case_id := "-".join(case)] = []
        session.sparkContext.setLocalProperty("case", case_id)
        df = QUERIES[case[0]](session, input_dir)
        return df.toArrow(), "".join([*plans.pop(case_id), get_physical_plan(df)])

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in [
            (DataFrame, "checkpoint"),
            (DataFrameWriter, "parquet"),
            (DataFrameWriter, "csv"),
        ]:
            patch.setattr(
                cls, method_name, with_plan_capture(getattr(cls, method_name))
            )
        yield {
            case: pool.submit(run_case, case, *map(request.getfixturevalue, case[1:]))
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(
    request, results, case
):
    name, _, dir_fixture = case
    table, plan = results[case].result()
    assert_tables_equal(
        table, run_sql(REFERENCE_SQL[name], request.getfixturevalue(dir_fixture))
    )
    for operator in (
        "EvalPython",
        "MapInArrow",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert operator not in plan
