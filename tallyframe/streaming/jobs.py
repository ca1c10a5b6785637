"""Structured Streaming jobs over order lines as they arrive.

Sources are folders that receive new Parquet files (order lines, or the lines
of landed CSV files); each micro-batch takes the oldest unseen files, so a
feed landed in delivery order is processed in that order.  Progress lives in
the query's checkpoint folder, so a stopped query restarts where it left off.

Two kinds of sink keep results exactly once across restarts:

* appends go to a Parquet file sink, whose commit log lists the files of
  every finished batch; readers of the sink folder see only those files, so
  a batch replayed after a crash never shows twice;
* running summaries keep their totals in Spark's state store and, after each
  batch, upsert the keys that changed into a ``VersionedTable``.  The state
  holds each key's full current value, so replaying a batch writes the same
  values again.

Large state (every order id for de-duplication, every customer for running
totals) belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set on the session.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tallyframe.functions.columns import lenient_date, order_value, split_tags
from tallyframe.sources.landed_csv import landed_files, parse_order_lines
from tallyframe.sources.tables import CSV_LINES, ORDER_BUSINESS_COLUMNS, SALES_ORDERS
from tallyframe.sources.versioned import VersionedTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Order ids are handled in so many groups, whatever their number, so that a task holds one small group at a time.
# A running query's checkpoint depends on it.
ID_GROUPS = 256


# --- sources -------------------------------------------------------------------

def _file_stream(spark: SparkSession, schema: T.StructType, folder: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def order_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Order lines from Parquet files landing in ``folder``, oldest files first.

    ``files_per_batch`` None takes all files that have landed as one batch.
    """
    return _file_stream(spark, SALES_ORDERS, folder, files_per_batch)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Lines of landed CSV files (file, line_no, line, arrived_at) from Parquet files in ``folder``."""
    return _file_stream(spark, CSV_LINES, folder, files_per_batch)


# --- sinks -----------------------------------------------------------------------

def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query, optionally with its own number of state partitions.

    Spark fixes a query's state partitioning from ``spark.sql.shuffle.partitions``
    when it first starts (later restarts keep it), so the setting is applied
    only while the query starts and the session's value is restored.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def start_append(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 available_now: bool = True, interval: str | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet file sink, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = _trigger(writer.outputMode("append"), available_now, interval)
    return _start(writer, stream.sparkSession, state_partitions)


def upsert_into(table: VersionedTable, keys: list[str]):
    """A foreachBatch function replacing the rows of every key in the batch.

    Keys must be non-null (they are, for the summaries here).  Each batch
    reads the latest snapshot and commits the next one.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch is used twice; without this its state stage would run each time.
        batch = batch.persist()
        try:
            current = table.read()
            if current is None:
                merged = batch
            else:
                kept = current.join(batch.select(*keys), keys, how="left_anti")
                merged = kept.unionByName(batch)
            table.commit(merged)
        finally:
            batch.unpersist()

    return upsert


def start_upsert(stream: DataFrame, keys: list[str], table: VersionedTable, checkpoint: str,
                 available_now: bool = True, interval: str | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, upserting changed keys each batch."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_into(table, keys))
    )
    return _start(_trigger(writer, available_now, interval), stream.sparkSession, state_partitions)


def read_sink(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows committed to a Parquet file sink (only files its log lists).

    Pass the stream's schema to read a sink that has committed no rows yet.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# --- running summaries ---------------------------------------------------------------

def running_product_summary(orders: DataFrame) -> DataFrame:
    """Per-product line count and value, kept in the state store."""
    return orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(order_value()).alias("total_value")
    )


def running_customer_totals(orders: DataFrame) -> DataFrame:
    """Per non-null customer line count and value, kept in the state store."""
    return (
        orders.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum(order_value()).alias("total_value"))
    )


def running_tag_counts(orders: DataFrame) -> DataFrame:
    """Per-tag piece counts, kept in the state store."""
    return orders.select(F.explode(split_tags("tags")).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("tag_count")
    )


# --- totals that follow corrections --------------------------------------------------------

# What decides which version of an order is current.  Numbers have a flag, so that nulls compare lowest and survive pandas.
_VERSION = ["ingested_at", "customer", "product", "order_date", "has_quantity", "quantity", "has_rate", "rate", "tags"]
_COUNTED = ["product", "has_quantity", "quantity", "has_rate", "rate"]
_VERSIONS = pa.schema([("id", pa.int64()), *((c, {"quantity": pa.int32(), "rate": pa.float64()}.get(
    c, pa.bool_() if c.startswith("has_") else pa.string())) for c in _VERSION)])


def _id_group() -> Column:
    """One of ``ID_GROUPS`` groups of order ids, each of which a task handles at once."""
    return F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS))


def _comparable(orders: DataFrame) -> DataFrame:
    numbers = [c for name, empty in (("quantity", F.lit(0)), ("rate", F.lit(0.0))) for c in (
        F.col(name).isNotNull().alias(f"has_{name}"), F.coalesce(name, empty).alias(name))]
    return orders.select("id", F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("ingested_at"),
                         "customer", "product", "order_date", *numbers, "tags").select(*_VERSIONS.names)


def _current(versions: pa.Table) -> pa.Table:
    """The greatest version of every order; of equal ones the one that was ``known``."""
    keys = [(c, "ascending") for c in ["id", *_VERSION, "known"]]
    ordered = versions.take(pc.sort_indices(versions, sort_keys=keys, null_placement="at_start"))
    ids = ordered.column("id").combine_chunks()
    return ordered.filter(pa.concat_arrays([pc.not_equal(ids.slice(1), ids.slice(0, len(ids) - 1)), pa.array([True])]))


def _delivered(rows: pd.DataFrame) -> pa.Table:
    columns = [pa.array(rows[f.name].to_numpy(), f.type, from_pandas=False) for f in _VERSIONS]
    return _current(pa.Table.from_arrays(columns, schema=_VERSIONS).append_column("known", pa.repeat(False, len(rows))))


def _packed(versions: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, versions.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(versions.combine_chunks())
    return sink.getvalue().to_pybytes()


def _replaced(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the current versions of a group of orders; pass on the counted columns of old ones to take back and of new ones to add."""
    delivered = pa.concat_tables([_delivered(part) for part in parts if len(part)])
    before = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else _VERSIONS.empty_table()
    before = before.append_column("known", pa.repeat(True, len(before)))
    touched = pc.is_in(before.column("id"), value_set=delivered.column("id").combine_chunks())
    current = _current(pa.concat_tables([before.filter(touched), delivered]))
    new = current.filter(pc.invert(current.column("known")))
    if len(new):
        replaced = pc.is_in(before.column("id"), value_set=new.column("id").combine_chunks())
        state.update((_packed(pa.concat_tables([before.filter(pc.invert(replaced)), new]).drop_columns("known")),))
        for sign, versions in ((-1, before.filter(replaced)), (1, new)):
            if len(versions):
                changes = versions.select(_COUNTED).to_pandas()
                changes.insert(0, "sign", sign)
                yield changes


def order_changes(orders: DataFrame) -> DataFrame:
    """What each delivery changes: the amounts of a newly current version (sign 1) and of the one it replaces (sign -1).

    The state store remembers every order's current version, packed by groups
    of ids; a micro-batch reads and writes only the groups that it delivers to,
    each in one vectorized pass.  Exact repeats and re-sends without a change
    pass on nothing.
    """
    return _comparable(orders).withColumn("id_group", _id_group()).groupBy("id_group").applyInPandasWithState(
        _replaced, "sign int, product string, has_quantity boolean, quantity int, has_rate boolean, rate double", "versions binary", "append", "NoTimeout")


def no_changes(spark: SparkSession) -> DataFrame:
    """An empty set of changes, for a feed that has delivered nothing yet."""
    return spark.createDataFrame([], "sign int, product string, has_quantity boolean, quantity int, has_rate boolean, rate double")


_SUMS = ["order_count", "items", "with_items", "total", "with_value"]


def add_changes_to(table: VersionedTable):
    """A foreachBatch function adding signed amounts to the totals per product.

    Values are added as decimals, so taking an amount back leaves no rounding
    error behind.  Each snapshot records the last batch it holds, and a batch
    replayed after a crash is not added again.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        current = table.read()
        if current is not None:
            last = current.agg(F.max("batch_id")).first()[0]
            if last is not None and last >= batch_id:
                return
        sign, valued = F.col("sign"), F.col("has_quantity") & F.col("has_rate")
        parts = batch.select(
            "product", sign.cast("long").alias("order_count"), (sign * F.col("quantity").cast("long")).alias("items"),
            (sign * F.col("has_quantity").cast("int")).cast("long").alias("with_items"),
            F.when(valued, sign * order_value()).otherwise(0.0).cast("decimal(38,10)").alias("total"),
            (sign * valued.cast("int")).cast("long").alias("with_value"))
        if current is not None:
            parts = parts.unionByName(current.drop("batch_id"))
        table.commit(parts.groupBy("product").agg(*(F.sum(c).alias(c) for c in _SUMS)).withColumn("batch_id", F.lit(batch_id).cast("long")))

    return add


def start_corrected_sales(orders: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True,
                          interval: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep sales totals per product in ``table``, letting a correction replace the order's earlier version.

    ``table`` and ``checkpoint`` belong together: start both anew or neither.
    """
    writer = order_changes(orders).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(add_changes_to(table))
    return _start(_trigger(writer, available_now, interval), orders.sparkSession, state_partitions)


def corrected_sales(table: VersionedTable) -> DataFrame:
    """Products with current orders: order_count, item_count and total_value (null if no order has one)."""
    return table.read().where("order_count > 0").select(
        "product", "order_count", F.when(F.col("with_items") > 0, F.col("items")).alias("item_count"),
        F.when(F.col("with_value") > 0, F.col("total").cast("double")).alias("total_value"))


# --- alerts and windows ---------------------------------------------------------------

def late_order_alerts(orders: DataFrame, min_days: int = 2) -> DataFrame:
    """Lines arriving at least ``min_days`` whole days after their order day (stateless)."""
    day = lenient_date("order_date")
    delay = F.datediff(F.col("ingested_at").cast("date"), day)
    return (
        orders.select("id", day.alias("order_day"), "ingested_at", delay.cast("int").alias("delay_days"))
        .where(F.col("order_day").isNotNull() & (F.col("delay_days") >= min_days))
    )


def _delivered_by_day() -> Column:
    """Whether a line's order day is known to be no later than its delivery day."""
    return F.coalesce(lenient_date("order_date") <= F.col("ingested_at").cast("date"), F.lit(False))


def future_dated_lines(orders: DataFrame) -> DataFrame:
    """Lines whose order day lies after their delivery day, or whose delivery time is missing.

    ``daily_value_with_watermark`` leaves them out; append them to a sink of
    their own for correction.
    """
    return orders.where(lenient_date("order_date").isNotNull() & ~_delivered_by_day())


def daily_value_with_watermark(orders: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Final per-order-day line count and value, emitted once a day is closed.

    The event time is the start of the order day.  A day closes when the
    largest order day seen, minus ``lateness``, passes its end; lines for a
    closed day are dropped as too late.  Lines without a readable order day
    have no event time and are left out.  So are ``future_dated_lines``: a
    single mistyped year would otherwise close every day before it.
    """
    day = lenient_date("order_date")
    with_time = orders.where(_delivered_by_day()).select(
        day.alias("order_day"), day.cast("timestamp").alias("order_ts"), order_value().alias("v")
    )
    # Each one-day window holds exactly one order day, whatever the session
    # time zone, so the day itself is carried as a grouping column.
    return (
        with_time.withWatermark("order_ts", lateness)
        .groupBy(F.window("order_ts", "1 day"), "order_day")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("v").alias("total_value"))
        .select("order_day", "order_count", "total_value")
    )


# --- first delivery per id ----------------------------------------------------------------

FIRST_DELIVERY_ORDER = ["id", "ingested_at", *ORDER_BUSINESS_COLUMNS]


def _earliest(table: pa.Table) -> pa.Table:
    """Each id's earliest row: least delivery time, then least business columns, nulls lowest."""
    if table.num_rows == 0:
        return table
    order = pc.sort_indices(
        table, sort_keys=[(c, "ascending") for c in FIRST_DELIVERY_ORDER], null_placement="at_start"
    )
    ordered = table.take(order)
    ids = ordered.column("id")
    first = pc.not_equal(ids.slice(1), ids.slice(0, ids.length() - 1))
    keep = pa.concat_arrays([pa.array([True]), first.combine_chunks()])
    return ordered.filter(keep)


def _earliest_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each Arrow batch's earliest row per id, passed on at once."""
    for batch in batches:
        yield from _earliest(pa.Table.from_batches([batch])).to_batches()


def first_deliveries(orders: DataFrame) -> DataFrame:
    """Each id once: its first delivered row, remembered forever in the state store.

    Within a micro-batch each task first keeps every id's earliest row
    (least delivery time, ties broken by the least business columns, nulls
    lowest) of each Arrow batch, so a much-repeated id is reduced before the
    shuffle; the rows are then shuffled by groups of ids and each group is
    reduced on its own, leaving one row per id.  Python thus holds one group,
    not a partition.  Spark's streaming de-duplication then drops ids already
    seen in earlier batches.  With one row per id left in the batch, the result
    does not depend on row order, and a feed landed in delivery order passes
    each id's first delivery.
    """
    local = orders.mapInArrow(_earliest_per_batch, orders.schema)
    return local.groupBy(_id_group()).applyInArrow(_earliest, orders.schema).dropDuplicates(["id"])


# --- landed file ingestion ----------------------------------------------------------------

def ingest_landed_orders(lines: DataFrame) -> DataFrame:
    """Parse streamed lines of landed order files into typed rows and rejects.

    Output has a ``status`` column (``typed`` or ``rejected``) so that one
    file sink holds both, written in the same batch commit.
    """
    parsed = parse_order_lines(landed_files(lines, "landing/orders/"))
    return parsed.withColumn("status", F.when(F.col("well_formed"), "typed").otherwise("rejected")).drop(
        "well_formed"
    )

