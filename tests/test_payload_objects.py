"""Only a payload that is one JSON object counts as a message, and failed batches come back."""

import pytest
from pyspark.sql import functions as F

from ordermart.functions.payload import parse_payloads

# Deliberately corrupted payloads, made up for this test.
PAYLOADS = {'{"order_id": 1}': True, ' {"order_id": 1} ': True, '{"order_id": 1}{"order_id": 2}': False,
            '{"order_id": 1} junk}': False, '{"order_id": 1}}': False, "{'order_id': 1}": False,
            '{"order_id": 1},{"order_id": 2}': False, '{"order_id": "x"}': True, "[1]": False, "": False}


def test_only_single_objects_parse(spark):
    rows = parse_payloads(spark.createDataFrame([(p,) for p in PAYLOADS], "payload string")).collect()
    assert {r.payload: r.parse_ok for r in rows} == PAYLOADS


@pytest.mark.parametrize("payload, order_id, price", [
    ('{"order_id": 1, "price": 2, "x": NaN}', 1, 2.0), ('{"order_id": 1, "price": NaN}', 1, None),
    ('{"order_id": 1, "price": -Infinity}', 1, None), ('{"order_id": 1, "price": 1e400}', 1, None),
    ('{"order_id": "x", "price": 1, "order_id": 7}', 7, 1.0), ('{"order_id": 7, "price": 1, "order_id": "x"}', None, 1.0),
    ('{"order_id": 7.0, "price": 12345678901234567890123}', None, 12345678901234567890123.0),
    ('{"order_id": 99999999999999999999, "price": "1"}', None, None), ('{"order_id": -3, "price": 1, "x": {"a": 1, "a": 2}}', -3, 1.0)])
def test_unusual_values(spark, payload, order_id, price):
    # Payloads made up for this test.
    row = parse_payloads(spark.createDataFrame([(payload,)], "payload string")).first()
    assert (row.parse_ok, row.order_id, row.price) == (True, order_id, price)


@pytest.mark.parametrize("timestamp, micros", [
    ("1789603210.5893979", 1789603210589397), ("-1.0000019", -1000001), ("-62135596800.0000009", -62135596800000000),
    ("-62135596800.000001", None), ("253402300799.9999999", 253402300799999999), ("253402300800", None), ("1e19", None)])
def test_instants_are_cut_to_microseconds(spark, timestamp, micros):
    # Payloads made up for this test.
    rows = parse_payloads(spark.createDataFrame([(f'{{"timestamp": {timestamp}}}',)], "payload string"))
    assert rows.select(F.unix_micros("event_time")).first()[0] == micros


def test_parsing_computes_each_instant_once(spark):
    rows = parse_payloads(spark.createDataFrame([("{}",)], "payload string"))
    generator = next(line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "inline" in line)
    # The generator works out an expression as often as it is written, so the exact timestamp has to be ready.
    assert "timestamp_micros" not in generator
