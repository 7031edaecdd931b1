"""Hand-made rows for the reading, cleaning and loading rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from removal import remove_files

from tillroll.functions.text import date_from_text, int_from_text
from tillroll.maintenance import commit_log
from tillroll.operators.cleaning import clean_basket_lines, clean_customers, clean_transactions
from tillroll.sinks import store
from tillroll.sinks.export import export_table, read_export
from tillroll.sources.csv_lines import parse_csv_lines, read_csv
from tillroll.sources.files import read_directory, read_file
from tillroll.sources.json_lines import BASKET_FIELDS, corrupt_lines, parse_records, read_json
from tillroll.sources.listing import find_files
from tillroll.sources.tables import load_table


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)
    return path


def lines_frame(spark, lines, path="landing/sales/transactions/d=2021-01-01/a.json"):
    rows = [(path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


# -- missing, empty and mixed inputs --------------------------------------------------


def test_missing_path_is_an_error_naming_it(spark, scratch):
    missing = os.path.join(scratch, "nowhere")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_file(spark, missing)


def test_empty_folder_is_an_error(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(FileNotFoundError, match="no file selected"):
        read_directory(spark, os.path.join(scratch, "empty"))


def test_mixed_extensions_are_an_error(spark, scratch):
    write(os.path.join(scratch, "in", "a.csv"), "k,v\na,1\n")
    write(os.path.join(scratch, "in", "b.json"), '{"k": "b"}\n')
    with pytest.raises(ValueError, match="mix extensions"):
        read_directory(spark, os.path.join(scratch, "in"))


def test_unknown_extension_is_an_error(spark, scratch):
    path = write(os.path.join(scratch, "notes.txt"), "hello\n")
    with pytest.raises(ValueError, match="no reader"):
        read_file(spark, path)


def test_folder_selection_skips_hidden_files_and_keeps_no_directory_column(spark, scratch):
    root = os.path.join(scratch, "tx")
    write(os.path.join(root, "d=2021-01-01", "a.json"), '{"customer_id": "C1"}\n')
    write(os.path.join(root, "_SUCCESS"), "")
    write(os.path.join(root, "d=2021-01-01", ".a.json.crc"), "crc")
    write(os.path.join(root, "notes.txt"), "not data\n")
    assert [r.path.rsplit("/", 1)[-1] for r in find_files(spark, root, r"\.json").collect()] == ["a.json"]
    df = read_directory(spark, root, pattern=r"\.json")
    assert "d" not in df.columns
    assert df.count() == 1


def test_folder_and_file_names_with_spaces_are_read(spark, scratch):
    write(f"{scratch}/in/new customers/part 1.csv", "customer_id,loyalty_score\nC1,3\n")
    write(f"{scratch}/in/new customers/50%25 off.csv", "customer_id,loyalty_score\nC2,4\n")
    rows = read_directory(spark, f"{scratch}/in", pattern=r"new customers/.*\.csv$")
    assert sorted(r.customer_id for r in rows.collect()) == ["C1", "C2"]


# -- JSON -----------------------------------------------------------------------------


def test_json_numbers_infer_as_bigint_unless_read_as_text(spark, scratch):
    path = write(os.path.join(scratch, "v.json"), '{"v": 5}\n')
    assert dict(read_json(spark, path).dtypes)["v"] == "bigint"
    assert dict(read_json(spark, path, primitives_as_string=True).dtypes)["v"] == "string"


def test_corrupt_line_is_a_record_but_yields_no_item(spark):
    lines = lines_frame(spark, ['{broken', '{"customer_id": "C1", "basket": [{"product_id": "P1", "price": 1}]}'])
    records = parse_records(lines, BASKET_FIELDS).collect()
    assert sorted(r._corrupt_record or "" for r in records) == ["", "{broken"]
    assert clean_basket_lines(lines).count() == 1


@pytest.mark.parametrize(
    "line",
    ['{"a": 1} trailing', '{"a": 1}{"a": 2}', "[1, 2]", '"text"', "null", "{broken", '{"a": 1}]'],
)
def test_anything_but_one_json_object_is_corrupt(spark, line):
    assert corrupt_lines(lines_frame(spark, [line])).count() == 1


def test_blank_lines_are_neither_records_nor_corrupt(spark):
    lines = lines_frame(spark, ["", "   ", "\t"])
    assert parse_records(lines, BASKET_FIELDS).count() == 0
    assert corrupt_lines(lines).count() == 0


def test_baskets_empty_absent_null_element_and_repeat(spark):
    lines = lines_frame(
        spark,
        [
            '{"customer_id": "C1", "date_of_purchase": "2021-01-01 10:00:00", "basket": []}',
            '{"customer_id": "C2", "date_of_purchase": "2021-01-01 10:00:00"}',
            '{"customer_id": "C3", "date_of_purchase": "2021-01-01 10:00:00", "basket": [null]}',
            '{"customer_id": "C4", "date_of_purchase": "2021-01-01 10:00:00", '
            '"basket": [{"product_id": "P1", "price": 3}, {"product_id": "P1", "price": 3}]}',
        ],
    )
    rows = clean_basket_lines(lines).collect()
    per_customer = {}
    for r in rows:
        per_customer.setdefault(r.customer_id, []).append(r)
    assert set(per_customer) == {"C3", "C4"}
    assert [(r.price, r.product_id) for r in per_customer["C3"]] == [(None, None)]
    assert len(per_customer["C4"]) == 2


def test_price_rules(spark):
    # Made-up prices covering every written form the cleaning accepts or rejects.
    prices = ['7', '" 7 "', '7.9', '-7.9', '"7.9"', '"abc"', '""', '3000000000', '1e2', '"1e2"', 'null', 'true', '{"x": 1}']
    expected = [7, 7, 7, -7, 7, None, None, None, None, None, None, None, None]
    lines = [
        json.dumps({"customer_id": f"C{i}", "date_of_purchase": "2021-01-01"})[:-1] + f', "basket": [{{"price": {p}}}]}}'
        for i, p in enumerate(prices)
    ]
    rows = {r.customer_id: r.price for r in clean_basket_lines(lines_frame(spark, lines)).collect()}
    assert [rows[f"C{i}"] for i in range(len(prices))] == expected


def test_text_values_are_kept_exactly(spark):
    lines = lines_frame(spark, ['{"customer_id": " c12 ", "date_of_purchase": "2021-01-01T10:00:00", "basket": [{"product_id": "p 1", "price": 1}]}'])
    row = clean_basket_lines(lines).first()
    assert (row.customer_id, row.product_id, row.date) == (" c12 ", "p 1", dt.date(2021, 1, 1))


def test_integer_text_rule(spark):
    texts = ["7", " 7 ", "7.9", "-7.9", "abc", "", "3000000000", "1e2", "+4", "7."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(int_from_text(F.col("t"))).collect()] == [7, 7, 7, -7, None, None, None, None, 4, None]


def test_date_text_rule(spark):
    texts = ["2021-03-04 23:59:17.123456", "2021-03-04", "2021-3-4", "04/03/2021", "2021-02-30", "2021-03-04x", "2021-03-04T01:02:03"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(date_from_text(F.col("t"))).collect()]
    assert got == [dt.date(2021, 3, 4), dt.date(2021, 3, 4), None, None, None, None, dt.date(2021, 3, 4)]


# -- CSV ------------------------------------------------------------------------------


def test_malformed_csv_rows_drop_under_any_projection(spark):
    # Header k,v; rows with too few and too many fields are malformed.
    lines = spark.createDataFrame(
        [("f.csv", 1, "k,v"), ("f.csv", 2, "a,1"), ("f.csv", 3, "b"), ("f.csv", 4, "c,3,9"), ("f.csv", 5, "d,"), ("f.csv", 6, "e,x")],
        "path string, line_no int, line string",
    )
    parsed = parse_csv_lines(lines, ["k", "v"])
    assert sorted(r.k for r in parsed.collect()) == ["a", "d", "e"]
    assert sorted(r.k for r in parsed.select("k").collect()) == ["a", "d", "e"]
    assert parsed.select("v").count() == 3
    assert [r.v for r in parsed.filter(F.col("k") == "d").collect()] == [None]


def test_reordered_headers_map_by_name(spark, scratch):
    write(os.path.join(scratch, "c", "one.csv"), "k,v\na,1\n")
    write(os.path.join(scratch, "c", "two.csv"), "v,k\n2,b\n")
    rows = {r.k: r.v for r in read_csv(spark, [os.path.join(scratch, "c", "one.csv"), os.path.join(scratch, "c", "two.csv")]).collect()}
    assert rows == {"a": "1", "b": "2"}


def test_quoted_fields_and_missing_columns(spark):
    lines = spark.createDataFrame(
        [
            ("a.csv", 1, "product_id,product_description,product_category"),
            ("a.csv", 2, 'P1,"Apple, red ""gala""",food '),
            ("a.csv", 3, ""),
            ("b.csv", 1, "product_id,product_category"),
            ("b.csv", 2, '"P2",Food'),
        ],
        "path string, line_no int, line string",
    )
    rows = {r.product_id: r for r in parse_csv_lines(lines).collect()}
    assert rows["P1"].product_description == 'Apple, red "gala"'
    assert rows["P1"].product_category == "food "
    assert rows["P2"].product_description is None and rows["P2"].product_category == "Food"


def test_cleaners_start_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    lines = lines_frame(spark, ['{"customer_id": "C1"}'])
    clean_transactions(parse_records(lines, BASKET_FIELDS))
    clean_customers(spark.createDataFrame([("C1", "7")], "customer_id string, loyalty_score string"))
    assert set(tracker.getJobIdsForGroup(None)) == before


# -- keyed tables ---------------------------------------------------------------------


def keyed(spark, rows):
    return spark.createDataFrame(rows, "k int, v string")


def test_insert_only_merge(spark, scratch):
    path = os.path.join(scratch, "t")
    store.write_table(spark, keyed(spark, [(1, "a"), (None, "n")]), path, ["k"])
    commit = store.merge_insert_only(spark, keyed(spark, [(1, "z"), (2, "b"), (2, "c"), (None, "m")]), path, ["k"])
    assert sorted(store.read_table(spark, path).collect(), key=str) == sorted(
        [(1, "a"), (None, "n"), (2, "b"), (2, "c"), (None, "m")], key=str
    )
    assert (commit.source_rows, commit.inserted_rows) == (4, 3)


def test_two_column_key_keeps_shared_timestamp(spark, scratch):
    first = spark.createDataFrame([("C1", "t1", 1)], "c string, t string, p int")
    second = spark.createDataFrame([("C2", "t1", 2)], "c string, t string, p int")
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    for path, keys in ((one, ["t"]), (two, ["c", "t"])):
        store.create_or_merge(spark, first, path, keys)
        store.create_or_merge(spark, second, path, keys)
    assert store.read_table(spark, one).count() == 1
    assert store.read_table(spark, two).count() == 2


def test_missing_key_fails_before_writing(spark, scratch):
    path = os.path.join(scratch, "t")
    with pytest.raises(ValueError):
        store.create_or_merge(spark, keyed(spark, [(1, "a")]), path, [])
    assert not os.path.exists(path)


def test_non_table_path_is_refused(spark, scratch):
    path = os.path.join(scratch, "t")
    write(os.path.join(path, "readme.txt"), "not a table")
    with pytest.raises(ValueError, match="not a readable table"):
        store.create_or_merge(spark, keyed(spark, [(1, "a")]), path, ["k"])
    assert os.listdir(path) == ["readme.txt"]


def test_rerun_records_a_second_version_with_nothing_inserted(spark, scratch):
    path = os.path.join(scratch, "t")
    batch = keyed(spark, [(1, "a"), (2, "b")])
    store.create_or_merge(spark, batch, path, ["k"])
    second = store.create_or_merge(spark, batch, path, ["k"])
    history = commit_log.load_history(store.read_log(spark, path)).collect()
    assert [(h.version, h.operation, h.rows_added) for h in history] == [(1, "MERGE", 0), (0, "WRITE", 2)]
    assert second.inserted_rows == 0


def test_schema_evolution_by_name(spark, scratch):
    path = os.path.join(scratch, "t")
    store.write_table(spark, spark.createDataFrame([(1, "a")], "k int, v string"), path, ["k"])
    later = spark.createDataFrame([("x", 2)], "s string, k long")  # adds s, omits v, long key
    store.merge_insert_only(spark, later, path, ["k"], evolve_schema=True)
    table = store.read_table(spark, path)
    assert table.dtypes == [("k", "int"), ("v", "string"), ("s", "string")]
    assert sorted(table.collect(), key=str) == sorted([(1, "a", None), (2, None, "x")], key=str)


def test_uncastable_type_fails_before_writing(spark, scratch):
    path = os.path.join(scratch, "t")
    store.write_table(spark, spark.createDataFrame([(1, dt.date(2021, 1, 1))], "k int, d date"), path, ["k"])
    files_before = sorted(os.listdir(path))
    with pytest.raises(TypeError):
        store.merge_insert_only(spark, spark.createDataFrame([(2, [1])], "k int, d array<int>"), path, ["k"])
    assert sorted(os.listdir(path)) == files_before


def test_replace_is_staged_and_keeps_old_files_for_retention(spark, scratch):
    path = os.path.join(scratch, "t")
    store.write_table(spark, keyed(spark, [(1, "a")]), path)
    store.write_table(spark, spark.createDataFrame([("x",)], "other string"), path)
    assert store.read_table(spark, path).collect() == [("x",)]
    assert os.listdir(os.path.join(store.meta_dir(path), "retired"))


def test_stopped_create_leaves_no_table(spark, scratch):
    path = os.path.join(scratch, "t")
    failing = keyed(spark, [(1, "a"), (2, "b")]).repartition(2).withColumn(
        "v", F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("stop"))).otherwise(F.col("v"))
    )
    with pytest.raises(Exception):
        store.create_or_merge(spark, failing, path, ["k"])
    assert not os.path.exists(path)
    store.create_or_merge(spark, keyed(spark, [(1, "a")]), path, ["k"])
    assert store.read_table(spark, path).count() == 1


def test_load_table_merges_file_schemas_and_names_missing_paths(spark, scratch):
    path = os.path.join(scratch, "t")
    keyed(spark, [(1, "a")]).write.parquet(path)
    spark.createDataFrame([(2, "b", "s")], "k int, v string, s string").write.mode("append").parquet(path)
    assert sorted(load_table(spark, path).collect(), key=str) == sorted([(1, "a", None), (2, "b", "s")], key=str)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_table(spark, os.path.join(scratch, "nowhere"))


# -- exports --------------------------------------------------------------------------


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_export_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame([("C1", 7, dt.date(2021, 1, 1))], "c string, n int, d date")
    path = os.path.join(scratch, fmt)
    export_table(spark, df, path, fmt)
    assert read_export(spark, path, fmt, df.schema).collect() == df.collect()


def test_export_over_its_own_input_keeps_the_data(spark, scratch):
    path = os.path.join(scratch, "t")
    keyed(spark, [(1, "a"), (2, "b")]).write.parquet(path)
    export_table(spark, spark.read.parquet(path).filter(F.col("k") == 2), path, "parquet")
    assert spark.read.parquet(path).collect() == [(2, "b")]


def test_unknown_export_format_writes_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    with pytest.raises(ValueError, match="unknown export format"):
        export_table(spark, keyed(spark, [(1, "a")]), path, "avro2")
    assert not os.path.exists(path)


# -- retention ------------------------------------------------------------------------


def test_retention_boundary(spark):
    as_of = dt.datetime(2022, 1, 10, 12, 0, 0)
    log = spark.createDataFrame(
        [
            ("t", 0, as_of - dt.timedelta(hours=400), "WRITE", None, 1, "add", "old_live", 1, 1),
            ("t", 0, as_of - dt.timedelta(hours=400), "WRITE", None, 1, "add", "r167", 1, 1),
            ("t", 0, as_of - dt.timedelta(hours=400), "WRITE", None, 1, "add", "r169", 1, 1),
            ("t", 1, as_of - dt.timedelta(hours=169), "WRITE", None, 1, "remove", "r169", 1, 1),
            ("t", 2, as_of - dt.timedelta(hours=167), "WRITE", None, 1, "remove", "r167", 1, 1),
            ("t", 3, as_of, "MERGE", "k", 1, "add", "new", 1, 1),
        ],
        "table_path string, version long, committed_at timestamp, operation string, merge_key string, source_rows long, "
        "action string, file_path string, size_bytes long, num_records long",
    )
    storage = spark.createDataFrame(
        [(name, "t", 1, as_of - dt.timedelta(hours=500)) for name in ["old_live", "r167", "r169", "new"]],
        "file_path string, table_path string, size_bytes long, modified_at timestamp",
    )
    assert [r.file_path for r in commit_log.expired_files(log, storage).collect()] == ["r169"]


def test_large_csv_split_across_tasks_keeps_its_header(spark, scratch):
    path = os.path.join(scratch, "big", "customers.csv")
    rows = [f"C{i},{i % 10 + 1}" for i in range(20000)]
    write(path, "customer_id,loyalty_score\n" + "\n".join(rows) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_csv(spark, path)
        assert df.rdd.getNumPartitions() > 1 or spark.read.text(path).rdd.getNumPartitions() > 1
        got = sorted((r.customer_id, r.loyalty_score) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted((f"C{i}", str(i % 10 + 1)) for i in range(20000))


def test_create_into_an_existing_empty_folder_keeps_the_folder(spark, scratch):
    path = os.path.join(scratch, "t")
    os.makedirs(path)
    store.create_or_merge(spark, keyed(spark, [(1, "a")]), path, ["k"])
    assert store.read_table(spark, path).collect() == [(1, "a")]


def test_an_export_keeps_what_it_replaces(spark, scratch):
    path = os.path.join(scratch, "out", "t")
    for value in ("old", "new"):
        export_table(spark, keyed(spark, [(1, value)]), path, "parquet")
    assert read_export(spark, path, "parquet").collect() == [(1, "new")]
    (replaced,) = os.listdir(os.path.join(scratch, "out", "_replaced"))
    assert read_export(spark, os.path.join(scratch, "out", "_replaced", replaced), "parquet").collect() == [(1, "old")]
    assert sorted(os.listdir(os.path.join(scratch, "out"))) == ["_replaced", "t"]


def test_only_retired_files_expire(spark, scratch):
    path = os.path.join(scratch, "t")
    store.write_table(spark, keyed(spark, [(1, "a")]), path, ["k"])
    store.write_table(spark, keyed(spark, [(2, "b")]), path, ["k"])
    from tillroll.maintenance import retention

    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(hours=200)
    assert retention.list_expired(spark, path, as_of=later).count() > 0
    assert os.listdir(os.path.join(store.meta_dir(path), "retired"))  # listed, nothing deleted
    remove_files(retention.list_expired(spark, path, as_of=later))
    assert os.listdir(os.path.join(store.meta_dir(path), "retired")) == []
    assert store.read_table(spark, path).collect() == [(2, "b")]
    assert retention.list_expired(spark, path, as_of=later).count() == 0
