"""Erasure of customers on request: their data goes, sales totals stay.

Every table that holds personal data is written anew without the customers and
takes the place of the old one.  Sales lines stay, but name no customer any more.
The old files still hold the data: ``files_to_remove`` lists them, for whoever
administers the storage to delete once no reader uses them.  An erasure is
complete only then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.payload import parse_payloads
from ordermart.operators.orders import spread
from ordermart.plans.cycle import store_by_month
from ordermart.plans.refresh import refresh_marts
from ordermart.sources.warehouse import Warehouse

#: Tables whose rows about a customer are removed, with the column that holds the customer's id.
PROFILES = {"user_docs": "id", "user_docs_rejects": "id", "dim_user": "user_id"}
MESSAGES = ("order_messages", "rejected_order_events")
#: Marts with values that depend on who bought.
MARTS = ("daily_sales", "customer_ltv")
#: A customer's id as written in a message, whether or not the message can be parsed.
WRITTEN_ID = r'"user_id"\s*:\s*"?(-?[0-9]+)'


def messages_without(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Messages that name none of the customers, neither in their parsed ``user_id`` nor in their text.

    Nearly all messages name one customer, so they are looked up by that id in
    place.  Only those that name several are compared by their payload.
    """
    ids = customers.select("user_id")
    written = F.coalesce(F.array_distinct(F.regexp_extract_all("payload", F.lit(WRITTEN_ID), F.lit(1))), F.array().cast("array<string>"))
    named = parse_payloads(spread(messages)).withColumn("_written", written).join(ids, "user_id", "left_anti")
    texts = ids.select(F.col("user_id").cast("string").alias("_id"))
    one = named.where(F.size("_written") <= 1).join(texts, F.get("_written", F.lit(0)) == F.col("_id"), "left_anti")
    several = named.where(F.size("_written") > 1)
    hit = several.select("payload", F.explode("_written").alias("_id")).join(texts, "_id", "left_semi").select("payload").distinct()
    return one.unionByName(several.join(hit, "payload", "left_anti")).select(*messages.columns)


def sales_without(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """All sales lines; those of the customers have no ``user_id``."""
    erased = customers.select("user_id", F.lit(True).alias("_erased"))
    return (fact.join(erased, "user_id", "left").withColumn("user_id", F.when(F.col("_erased").isNull(), F.col("user_id")))
            .select(*fact.columns))


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Erase the customers in ``customers.user_id`` from all tables; returns what was erased from each.

    ``customers`` may have any number of rows; repeated and null ids are ignored.
    A run that failed can be repeated: tables already cleaned have nothing left
    to erase, and the counts are those of the run that returns them.  What other
    jobs add meanwhile is kept as it is, so erase again after loading messages
    that are older than the request.
    """
    customers = customers.select(F.col("user_id").cast("long")).where("user_id IS NOT NULL").distinct()
    account = []
    for name in (*MESSAGES, *PROFILES, "fact_sales"):
        loads = warehouse.loads(name)
        table = warehouse.read(name, loads)
        # Rows that hold personal data: all, or the sales lines that name a customer.
        personal = F.count("user_id" if name == "fact_sales" else F.lit(1))
        count = [F.count(F.lit(1)), personal]
        before, before_personal = table.agg(*count).first()
        if name in MESSAGES:
            warehouse.replace(name, messages_without(table, customers), merged=loads)
        elif name in PROFILES:
            warehouse.replace(name, table.join(customers.withColumnRenamed("user_id", PROFILES[name]), PROFILES[name], "left_anti")
                              .select(*table.columns), merged=loads)
        elif "sale_month" in warehouse.stored(name).columns:
            store_by_month(warehouse, sales_without(table, customers), loads)
        else:
            warehouse.replace(name, sales_without(table, customers), merged=loads)
        after, after_personal = warehouse.stored(name).agg(*count).first()
        account.append((name, before, before_personal - after_personal, after))
    saved = [mart for mart in MARTS if warehouse.exists(mart)]
    if saved:
        refresh_marts(warehouse, saved)
    return warehouse.spark.createDataFrame(account, "table_name string, rows_before long, rows_erased long, rows_after long")


def files_to_remove(warehouse: Warehouse) -> list[str]:
    """Old files and folders that may still hold data of erased customers."""
    return [path for name in (*MESSAGES, *PROFILES, "fact_sales", *MARTS) for path in warehouse.superseded(name)]
