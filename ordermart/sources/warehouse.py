"""The warehouse: named tables, their versions and the loads added to them.

A table starts as ``<root>/<name>.parquet`` (a file or a folder), which is never
changed.  Everything written later lies under ``<target>/<name>``:

* ``version=<time>``: the whole table, written anew.  The latest complete version
  is the table, so readers see the old or the new one, never a mix.
* ``loads/load_id=<id>/attempt=<attempt>``: the rows of one load.  A load that is
  already there is skipped, so a repeated batch adds nothing.

A folder counts from the moment Spark marks it as successfully written; what a
crash leaves behind is ignored.  A version names the loads whose rows it already
holds.  Loads that came in while it was written are therefore still added to it.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import LOAD_TABLES, TABLES
from ordermart.session import matching_paths, read_text, write_text

LOAD_ID = "load_id"
#: Rows of these tables are told apart by a key: a version's row wins over an appended one.
KEYS = {"dim_user": "user_id"}
_MERGED = "_merged_loads"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared column order."""
    return _declared(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


def _declared(df: DataFrame, name: str) -> DataFrame:
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _load_ident(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
        raise ValueError(f"not a load identifier: {load_id!r}")
    return load_id


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a table name: {name!r}")
    return name


class Warehouse:
    """Tables that start under ``root``; versions and loads go under ``target``.

    ``root`` may be read-only; ``target`` is ``root`` by default.  With a
    ``database``, every new version also becomes the catalog table of its name.
    """

    def __init__(self, spark: SparkSession, root: str, target: str | None = None,
                 database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = (target or root).rstrip("/")
        self.database = database

    # -- places ------------------------------------------------------------
    def _complete(self, pattern: str) -> list[str]:
        """Successfully written folders that match a pattern, in order of their names."""
        done = "/_SUCCESS"
        return sorted(path[:-len(done)] for path in matching_paths(self.spark, f"{self.target}/{pattern}{done}"))

    def version(self, name: str) -> str | None:
        """Folder of the latest version of a table, if one was written."""
        versions = self._complete(f"{_ident(name)}/version=*")
        return versions[-1] if versions else None

    def location(self, name: str) -> str:
        """Folder or file that holds a table without its later loads."""
        return self.version(name) or f"{self.root}/{_ident(name)}.parquet"

    def exists(self, name: str) -> bool:
        return bool(self.version(name) or matching_paths(self.spark, f"{self.root}/{_ident(name)}.parquet"))

    def _merged(self, name: str) -> list[str]:
        version = self.version(name)
        return read_text(self.spark, f"{version}/{_MERGED}").split() if version else []

    def _load_folders(self, name: str, load_id: str = "*") -> dict[str, str]:
        folders = {}
        for path in self._complete(f"{_ident(name)}/loads/{LOAD_ID}={load_id}/attempt=*"):
            folders.setdefault(path.rsplit(f"{LOAD_ID}=", 1)[1].split("/")[0], path)
        return folders

    def loads(self, name: str) -> list[str]:
        """Ids of all complete loads of a table, also of those in its latest version."""
        return sorted({*self._load_folders(name), *self._merged(name)})

    def separate_loads(self, name: str) -> list[str]:
        """Ids of the loads whose own files are there, so that ``read_loads`` finds their rows."""
        return sorted(self._load_folders(name))

    def superseded(self, name: str) -> list[str]:
        """Files and folders whose rows the latest version has taken in or left out.

        These are the original table, older versions and merged loads.  Nothing
        that is being written now is among them.
        """
        version = self.version(name)
        if version is None:
            return []
        older = [path for path in matching_paths(self.spark, f"{self.target}/{name}/version=*") if path < version]
        merged = [path for load in self._merged(name) for path in matching_paths(self.spark, f"{self.target}/{name}/loads/{LOAD_ID}={load}")]
        return matching_paths(self.spark, f"{self.root}/{name}.parquet") + older + merged

    # -- reads ---------------------------------------------------------------
    def read(self, name: str, loads: Iterable[str] | None = None, exclude_load: str | None = None) -> DataFrame:
        """A table with its loads: all, or only those named in ``loads``.

        ``exclude_load`` leaves out one load, so that its repetition sees the
        table as the first attempt did.
        """
        base = _declared(self.stored(name), name)
        merged = set(self._merged(name))
        later = [i for i in self._load_folders(name) if i not in merged and i != exclude_load and (loads is None or i in loads)]
        if not later:
            return base
        added = self.read_loads(name, later).select(*base.columns)
        if name in KEYS:
            added = added.join(base.select(KEYS[name]), KEYS[name], "left_anti").select(*base.columns)
        return base.unionByName(added)

    def stored(self, name: str) -> DataFrame:
        """The latest version alone, with the columns it is partitioned by."""
        version = self.version(name)
        if version is None:
            if name in LOAD_TABLES and not self.exists(name):
                return self.spark.createDataFrame([], TABLES[name])
            return read_table(self.spark, self.root, name)
        reader = self.spark.read
        return (reader.schema(TABLES[name]) if name in TABLES else reader).parquet(version)

    def read_loads(self, name: str, loads: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table's loads with their ``load_id``: all, or those named."""
        schema = T.StructType([*TABLES[name].fields, T.StructField(LOAD_ID, T.StringType())])
        folders = self._load_folders(name)
        paths = [folders[i] for i in (folders if loads is None else loads) if i in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.target}/{name}/loads").parquet(*paths).drop("attempt")

    def sales_between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Sales lines of the days from ``start`` to ``end``, with their ``full_date``.

        Once the sales lines are stored by month, only the months of these days
        are read, and the loads added since.
        """
        days = self.read("dim_date").where(F.col("full_date").between(start, end)).select("date_id", "full_date")
        fact = self.stored("fact_sales")
        if "sale_month" in fact.columns:
            fact = fact.where(F.col("sale_month").between(100 * start.year + start.month, 100 * end.year + end.month))
        later = self.read_loads("fact_sales", set(self.loads("fact_sales")) - set(self._merged("fact_sales")))
        columns = TABLES["fact_sales"].names
        return fact.select(*columns).unionByName(later.select(*columns)).join(F.broadcast(days), "date_id")

    # -- catalog ---------------------------------------------------------------
    def create_tables(self, names: tuple[str, ...] = ("dim_product", "dim_user", "dim_date",
                                                     "dim_category", "fact_sales")) -> None:
        """Create empty tables with the declared schemas where absent."""
        for name in names:
            if not self.exists(name):
                self.replace(name, self.spark.createDataFrame([], TABLES[name]))

    def register_views(self) -> list[str]:
        """Expose the staging view and summary views to SQL under their names."""
        from ordermart.plans import marts, views

        fact, product = self.read("fact_sales"), self.read("dim_product")
        user, date = self.read("dim_user"), self.read("dim_date")
        registered = {
            "stg_sales": marts.stg_sales(fact, product, user, date),
            "vw_sales_by_category": views.sales_by_category(fact, product),
            "vw_sales_by_date": views.sales_by_date(fact, date),
            "vw_top_products": views.top_products_view(fact, product),
        }
        for name, df in registered.items():
            df.createOrReplaceTempView(name)
        return sorted(registered)

    # -- writes --------------------------------------------------------------
    def replace(self, name: str, df: DataFrame, merged: Iterable[str] = (), partition_by: Iterable[str] = ()) -> str:
        """Write ``df`` as the next version of a table; returns its folder.

        ``merged`` names the loads whose rows ``df`` holds already: those the
        caller has read, so that rows appended meanwhile are neither lost nor
        doubled.
        """
        version = f"{self.target}/{_ident(name)}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_text(self.spark, f"{version}/{_MERGED}", "\n".join(merged))
        df.write.mode("append").partitionBy(*partition_by).parquet(version)
        if self.database:
            table = f"{_ident(self.database)}.{name}"
            if self.spark.catalog.tableExists(table):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
                self.spark.sql(f"REFRESH TABLE {table}")
            else:
                self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
        return version

    def has_load(self, name: str, load_id: str) -> bool:
        return bool(self._load_folders(name, _load_ident(load_id))) or load_id in self._merged(name)

    def append_load(self, name: str, df: DataFrame, load_id: str, partition_by: Iterable[str] = ()) -> bool:
        """Add one load's rows once; returns False when that load is already stored.

        Every attempt writes to a folder of its own, and an unfinished one is
        never read.
        """
        if self.has_load(name, load_id):
            return False
        df.write.partitionBy(*partition_by).parquet(f"{self.target}/{name}/loads/{LOAD_ID}={load_id}/attempt={uuid.uuid4().hex}")
        return True
