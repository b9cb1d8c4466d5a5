"""The continuous fact load: topic -> validated sales lines in the warehouse.

Each micro-batch is one load.  It is parsed and judged once, and then written
step by step:

1. placeholder users for unknown user ids go to ``dim_user`` (before any fact
   that names them);
2. new sales lines go to ``fact_sales``, their pairs to ``sales_pairs``;
3. rejected messages go to ``rejected_order_events`` with their reason;
4. one record per outcome goes to ``order_load_audit``, and the batch's duration
   and rate, or its error, to ``load_runs``.

Every step writes its load's rows once, and the load reads the warehouse without
them.  A batch that is repeated after a failure therefore writes only what is
missing and never adds a row twice.  The checkpoint makes sure that no message is
skipped.  One loader writes to a warehouse at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators import facts
from ordermart.schemas import TABLES
from ordermart.sources import pairs
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming import runner

#: Messages of these reasons may be accepted later, once catalog or calendar know more.
CURABLE = ("unknown_product", "no_date")


class FactLoader:
    """``foreachBatch`` function that loads one micro-batch of topic records."""

    def __init__(self, warehouse: Warehouse, stream_name: str = "orders"):
        self.warehouse = warehouse
        self.stream_name = stream_name
        self._last_sale_id: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The query's own id keeps apart streams that started from different checkpoints.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        self.load(batch, "-".join(filter(None, [self.stream_name, query, f"{batch_id:09d}"])))

    def load(self, messages: DataFrame, load_id: str) -> DataFrame:
        """Load a set of topic records as one load; returns its audit rows."""
        wh, started = self.warehouse, time.time()
        if not wh.has_load("order_load_audit", load_id):
            try:
                self._load(messages, load_id)
            except Exception as error:
                self._record(f"{load_id}.failed-{uuid.uuid4().hex[:8]}", started, None, str(error))
                raise
        audit = wh.read_loads("order_load_audit", [load_id])
        self._record(load_id, started, audit.where("outcome = 'received'").first()["rows"], None)
        return audit

    def _load(self, messages: DataFrame, load_id: str) -> None:
        wh = self.warehouse
        classified = facts.classify_messages(messages, wh.read("dim_product"), wh.read("dim_date"))
        classified = facts.load_columns(classified).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.store(classified, load_id)
            wh.append_load("rejected_order_events", facts.quarantined(classified), load_id)
            # The audit counts what this load has stored.
            written = facts.FactLoad(classified, wh.read_loads("fact_sales", [load_id]))
            wh.append_load("order_load_audit", written.audit(wh.read_loads("dim_user", [load_id])), load_id)
        finally:
            classified.unpersist()

    def store(self, classified: DataFrame, load_id: str) -> None:
        """Add the users and the sales lines that classified messages bring."""
        wh = self.warehouse
        load_time = F.timestamp_micros(F.lit(time.time_ns() // 1_000))
        users = facts.missing_users(classified, wh.read("dim_user", exclude_load=load_id))
        wh.append_load("dim_user", facts.with_timestamps(users, load_time), load_id)
        if not wh.has_load("fact_sales", load_id):
            if self._last_sale_id is None:  # all sales are searched once per loader
                self._last_sale_id = _last_sale_id(wh.read("fact_sales"))
            known = pairs.stored_among(wh, facts.stored_pairs(classified.where("reason IS NULL")))
            load = facts.load_classified(classified, wh.read("fact_sales"), load_time, known, self._last_sale_id)
            wh.append_load("fact_sales", load.facts.sortWithinPartitions("order_id"), load_id)
            self._last_sale_id = max(self._last_sale_id, _last_sale_id(wh.read_loads("fact_sales", [load_id])))
        pairs.add_pairs(wh, load_id)

    def _record(self, run_id: str, started: float, messages: int | None, error: str | None) -> None:
        seconds = time.time() - started
        run = (int(started * 1e6), seconds, messages, None if messages is None else messages / seconds, error)
        row = self.warehouse.spark.createDataFrame([run], "started long, seconds double, messages long, messages_per_second double, error string")
        row = row.withColumn("started", F.timestamp_micros("started")).withColumnRenamed("started", "started_at")
        self.warehouse.append_load("load_runs", row.select(*TABLES["load_runs"].names), run_id)


def _last_sale_id(sales: DataFrame) -> int:
    return sales.agg(F.max("sale_id")).first()[0] or 0


def start_fact_load(warehouse: Warehouse, stream: DataFrame, checkpoint: str, stream_name: str = "orders",
                    available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the continuous load of a topic stream into the warehouse."""
    loader = FactLoader(warehouse, stream_name)
    return runner.start(stream, loader, checkpoint, "append", name=f"fact-load-{stream_name}-{uuid.uuid4().hex[:8]}",
                        available_now=available_now, processing_time=processing_time)


def audit_totals(warehouse: Warehouse) -> DataFrame:
    """The sum of every load's audit records, one row per outcome."""
    audit = warehouse.read_loads("order_load_audit")
    return audit.groupBy("outcome").agg(F.sum("rows").cast("long").alias("rows"))


def load_runs(warehouse: Warehouse) -> DataFrame:
    """Start, duration and rate of every load, and the error of every failed attempt."""
    return warehouse.read_loads("load_runs").orderBy("started_at")


# -- messages refused earlier ----------------------------------------------------

def quarantine(warehouse: Warehouse) -> DataFrame:
    """Refused messages that no replay has settled."""
    settled = warehouse.read_loads("settled_order_events").select("msg_partition", "msg_offset")
    return warehouse.read("rejected_order_events").join(settled, ["msg_partition", "msg_offset"], "left_anti")


def replay_quarantine(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Try refused messages again against today's catalog and calendar.

    Only reasons that these can cure are tried.  Messages that are valid now
    are loaded or found to be stored, and leave the quarantine either way, so a
    second replay adds nothing.  A failed replay must be repeated under its own
    ``load_id``.  Returns the settled messages.
    """
    waiting = quarantine(warehouse).where(F.col("reason").isin(*CURABLE)).drop("reason")
    if not warehouse.has_load("settled_order_events", load_id):
        classified = facts.classify_messages(waiting, warehouse.read("dim_product"), warehouse.read("dim_date"))
        classified = facts.load_columns(classified).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            FactLoader(warehouse).store(classified, load_id)
            warehouse.append_load("settled_order_events", classified.where("reason IS NULL").select("msg_partition", "msg_offset"), load_id)
        finally:
            classified.unpersist()
    return warehouse.read_loads("settled_order_events", [load_id])
