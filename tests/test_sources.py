"""Tests for reading and writing files. The malformed lines are synthetic test data."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from bidsift.errors import InputError
from bidsift.plans.ingest import RequestLog, load_files
from bidsift.queries import deliveries as delivery_queries
from bidsift.queries.deliveries_sql import UPSERT_REQUEST_DELIVERIES
from bidsift.sources import deliveries, schemas
from bidsift.sources.storage import collect_bounded, resolve_shared_dir
from bidsift.sources.tables import (
    read_validated_parquet,
    read_csv,
    read_table,
    write_result,
    write_table,
)
from tests.support import (
    assert_tables_equal,
    collect_by_id,
    create_df,
    run_sql,
    write_tables,
)

HEADER = ",".join(schemas.BID_REQUESTS.names).upper()


def make_csv_line(id_, city="Town", label="1"):
    return f"{id_},Mobile,2.0,10.0.0.1,NA,{city},02139,,,,,,,{label}"


def test_loads_latin_1_directory_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        HEADER,
        make_csv_line(1, '"São ""X"", Y"'),
        "",
        make_csv_line(2, '"open'),
        make_csv_line(3, label="7"),
    ]
    (tmp_path / "in/a.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    (tmp_path / "in/b.csv").write_bytes(
        f"{HEADER}\n{make_csv_line(4, label='')}\n".encode("latin-1")
    )

    loaded_df = load_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_by_id(
        loaded_df, "usercity", "userplatformuid", "platform_id", "userzipcode", "is_hcp"
    ) == [
        ('São "X", Y', None, 2, "02139", 1),
        ("Town", None, 2, "02139", None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/outcome=rejected"))
    assert sorted(
        quarantine_df.select("file_name", "line_no", "reason", "line_bytes").collect()
    ) == [
        ("a.csv", 4, "bad_shape", lines[3].encode()),
        ("a.csv", 5, "bad_value", lines[4].encode()),
    ]


def test_rejects_file_with_reordered_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        HEADER.replace("URL,KEYWORDS", "KEYWORDS,URL")
    )
    with pytest.raises(InputError, match="header of swapped.csv"):
        load_files(spark, str(tmp_path / "swapped.csv"), str(tmp_path / "out"))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    for name, mtime in [("late.csv", 2000), ("z_early.csv", 1000)]:
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 801))
        )
        os.utime(tmp_path / name, (mtime, mtime))

    lines = sorted(deliveries.read_lines(session, str(tmp_path)).collect())
    assert [line.line_id for line in lines] == list(range(1, 1601))
    assert [(line.file_name, line.line_no, int(line.line_bytes)) for line in lines] == [
        (name, line_no, line_no)
        for name in ("z_early.csv", "late.csv")
        for line_no in range(1, 801)
    ]


def test_read_csv_resolves_columns_by_header_name(spark, tmp_path):
    text = 'Notes,Classification,Code\n"two\nlines","Équilibre, ""x""",E1\n,NA,N1\n'
    (tmp_path / "codes.csv").write_bytes(text.encode("latin-1"))
    codes_df = read_csv(spark, str(tmp_path / "codes.csv"), schemas.SPECIALTIES)
    assert sorted(codes_df.collect()) == [("E1", 'Équilibre, "x"'), ("N1", None)]
    with pytest.raises(InputError, match="lacks the columns"):
        read_csv(spark, str(tmp_path / "codes.csv"), schemas.AGENT_RULES)


def test_write_result_overwrites_and_round_trips_values(spark, tmp_path):
    names = [None, "", " padded ", 'a, "b"', "two\nlines", "back\\", "NA", "É😀", "#x"]
    rows = [(id_, id_ % 2, name) for id_, name in enumerate(names)]
    write_result(
        create_df(spark, [(99, 0, "old")], schemas.FINAL_RESULT),
        str(tmp_path),
        schemas.FINAL_RESULT,
    )
    stored_df = write_result(
        create_df(spark, rows, schemas.FINAL_RESULT),
        str(tmp_path),
        schemas.FINAL_RESULT,
    )

    assert sorted(stored_df.collect()) == rows
    assert stored_df.select("is_hcp").filter("is_hcp = 1").count() == 4
    assert all(
        file.read_text().startswith("id,is_hcp,taxonomy\n")
        for file in tmp_path.glob("*.csv")
    )


@pytest.mark.parametrize(
    "names",
    [
        ["notes.txt"],
        ["notes.txt", "seed=1.txt"],
        ["seed=1.txt"],
        ["_SUCCESS", "notes.txt"],
        ["a=1/notes.txt"],
    ],
)
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / names[0]):
        with pytest.raises(InputError, match="holds no table to replace"):
            write_table(spark.range(1), str(path))
    assert all((tmp_path / name).read_text() == "keep me" for name in names)


def test_schema_validation_rejects_wrong_type_and_missing_column(spark, tmp_path):
    spark.range(1).selectExpr("id AS code").write.parquet(str(tmp_path / "t"))
    with pytest.raises(
        InputError,
        match="code should be string but is bigint; classification .* missing",
    ):
        read_validated_parquet(spark, str(tmp_path / "t"), schemas.SPECIALTIES)


@pytest.mark.parametrize("second_id", [1, None])
def test_validation_rejects_duplicate_or_null_id(spark, tmp_path, second_id):
    folder = write_tables(tmp_path, scoring_requests=[{"id": 1}, {"id": second_id}])
    with pytest.raises(InputError, match="scoring_requests has a null or repeated id"):
        delivery_queries.validate_requests(spark, folder)


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(InputError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        resolve_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/data/warehouse"}
    )
    assert (
        [resolve_shared_dir(session)]
        == checkpoint_dirs
        == ["file:/data/warehouse/bidsift"]
    )


def test_delivery_upsert_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "request_csv_lines")
    log = RequestLog(spark, str(tmp_path))
    for file_filter in ("file_name >= 'f2'", "file_name < 'f2'", "file_name >= 'f1'"):
        log.requests.compact()
        log.merge(lines_df.filter(file_filter))

    expected = run_sql(UPSERT_REQUEST_DELIVERIES, odd_dir)
    assert_tables_equal(
        log.requests.read().select(*expected.column_names).toArrow(), expected
    )
    assert (
        log.quarantine.read().count()
        == deliveries.rejected(deliveries.parse_lines(lines_df)).count()
        > 0
    )
