import pytest

from quaylake.sources import tracked


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_key string, line_no int, line string")


def test_schema_grows_and_reruns_add_nothing(spark, tmp_path):
    ingest = tracked.TrackedSchemaIngest(spark, str(tmp_path / "t"),
                                         tracked.TRACKED_CUSTOMER_COLUMNS)
    # Made-up customer lines; the second delivery brings a new field.
    day1 = _lines(spark, [("c/customers_1.json", 1, '{"customer_id": 1, "email": "a@x"}'),
                          ("c/customers_1.json", 2, '{"customer_id": 2, "email": "b'),
                          ])
    day2 = _lines(spark, [("c/customers_2.json", 1,
                           '{"customer_id": 3, "loyalty_tier": "gold", "email": "c@x"}')])
    assert ingest.run(day1, 1) == 1
    assert ingest.run(day1, 1) == 0
    assert [n for n, _ in ingest.stored_schema()] == ["customer_id", "email"]
    assert ingest.run(day1.unionByName(day2), 2) == 1
    assert [n for n, _ in ingest.stored_schema()] == ["customer_id", "email", "loyalty_tier"]
    assert dict(ingest.stored_schema())["customer_id"] == "bigint"
    rows = {(r["customer_id"], r["loyalty_tier"], r["run_no"], r["corrupt_record"] is None)
            for r in ingest.read().collect()}
    assert rows == {(1, None, 1, True), (None, None, 1, False), (3, "gold", 2, True)}


def test_a_stop_after_the_schema_loses_no_type(spark, tmp_path, monkeypatch):
    ingest = tracked.TrackedSchemaIngest(spark, str(tmp_path / "t"), tracked.TRACKED_CUSTOMER_COLUMNS)
    # Made-up lines; the code of the second delivery looks like text, that of the first is a number.
    ingest.run(_lines(spark, [("c/customers_1.json", 1, '{"customer_id": 1, "code": 5}')]), 1)
    later = _lines(spark, [("c/customers_2.json", 1, '{"customer_id": 2, "code": "7", "vip": true}')])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tracked.inbox, "parse_json_lines", stop)
        ingest.run(later, 2)
    assert dict(ingest.stored_schema()) == {"code": "bigint", "customer_id": "bigint", "vip": "boolean"}
    assert ingest.run(later, 2) == 1
    assert {(r["customer_id"], r["code"], r["vip"]) for r in ingest.read_all().collect()} == \
        {(1, 5, None), (2, 7, True)}


def test_unforeseen_columns_are_stored(spark, tmp_path):
    ingest = tracked.TrackedSchemaIngest(spark, str(tmp_path / "t"),
                                         tracked.TRACKED_CUSTOMER_COLUMNS)
    # Made-up customer lines; the second delivery brings a field that no column list names.
    ingest.run(_lines(spark, [("c/customers_1.json", 1, '{"customer_id": 1}')]), 1)
    ingest.run(_lines(spark, [("c/customers_2.json", 1, '{"customer_id": 2, "vip": true}')]), 2)
    assert {(r["customer_id"], r["vip"]) for r in ingest.read_all().collect()} == \
        {(1, None), (2, True)}
    assert "vip" not in ingest.read().columns


def test_tracked_job_loads_each_line_once(spark, sf001):
    got = tracked.ingest_tracked_schema_job(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/delivery_lines.parquet")
    n = lines.where(lines.file_key.rlike(r"^source_files/customers/customers_.*\.json$")).count()
    assert got.count() == n
    assert got.columns[-1] == "run_no"
