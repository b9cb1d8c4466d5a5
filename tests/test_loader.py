"""The continuous fact load: batches, restarts and replays change nothing."""

import os
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.loader import FactLoader

FACT_KEYS = ["order_id", "user_id", "product_id", "date_id", "quantity", "unit_price", "revenue"]


def _multiset(df):
    return sorted(tuple((v is None, v if v is not None else 0) for v in r) for r in df.select(*FACT_KEYS).collect())


def test_reloading_keyed_lines_adds_nothing(spark, data_root, workdir):
    folder = f"{data_root}/odd"
    wh = Warehouse(spark, folder, target=os.path.join(workdir, "warehouse"))
    messages = spark.read.parquet(f"{folder}/order_messages.parquet")
    first = {r.outcome: r.rows for r in FactLoader(wh).load(messages, "first").collect()}
    again = {r.outcome: r.rows for r in FactLoader(wh).load(messages, "again").collect()}
    productless = (wh.read_loads("fact_sales").where("load_id = 'first' AND product_id IS NULL").count())
    assert again["inserted"] == productless
    assert again["rejected"] == first["rejected"]
    assert again["users_inferred"] == 0
    assert again["duplicate"] == first["inserted"] + first["duplicate"] - productless
