"""Live per-day KPIs from the event export read as a stream.

Intraday shards repeat events that later land again in the finalised shard,
and late rows arrive days after their event.  The stream therefore keeps
an append-only store of the events it has seen (one projected row per
event, keyed by a hash of every column except the shard columns) and, for
each micro-batch, recomputes only the days the batch touched from the
distinct events of those days.  Because results are recomputed rather
than incremented:

* a row counted twice in the store (an intraday copy, a repeat, or a batch
  replayed after a restart) still counts once;
* the result does not depend on arrival order or on how the input is split
  into batches;
* nothing is ever overwritten: each batch attempt appends its store slice
  and the fresh rows of the days it touched under its own batch id and a
  unique attempt id; readers take, per day, the row of the latest batch.
  A batch replayed after a failure recomputes the same rows, and files left
  by a failed attempt only repeat events, which count once.

State grows with the events of the retained days, stored by day first, and
each batch lists and reads only the folders of the days it touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import local_date_of_micros, param_int

SHARD_COLUMNS = ("shard_date", "is_intraday")
RESULT_COLUMNS = ["local_date", "events", "users", "sessions", "purchases", "revenue"]


def event_key(df: DataFrame) -> F.Column:
    """A 256-bit key over every column but the shard columns."""
    ident = [c for c in df.columns if c not in SHARD_COLUMNS]
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in ident])), 256)


def project_events(batch: DataFrame) -> DataFrame:
    """The store row of each event: key, day and the fields the KPIs need."""
    return batch.select(
        event_key(batch).alias("event_key"),
        local_date_of_micros(F.col("event_timestamp")).alias("local_date"),
        "user_pseudo_id", param_int("ga_session_id").alias("session_id"),
        "event_name", F.col("ecommerce.purchase_revenue").alias("revenue"))


def day_kpis(store_rows: DataFrame) -> DataFrame:
    """KPIs per day from store rows, each distinct event counted once."""
    events = store_rows.dropDuplicates(["event_key"])
    purchase = F.col("event_name") == "purchase"
    return events.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("user_pseudo_id", "session_id").alias("sessions"),
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
    ).select(*RESULT_COLUMNS)


class LiveKpiSink:
    """``foreachBatch`` handler maintaining the event store and the results."""

    def __init__(self, store_path: str, results_path: str):
        self.store_path = store_path
        self.results_path = results_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A letter first, so the folder value is always read back as text.
        attempt = "a" + uuid.uuid4().hex[:12]
        rows = project_events(batch).persist()
        try:
            # One value per calendar day the batch touched.
            days = sorted(r["local_date"] for r in rows.select("local_date").distinct().collect()
                          if r["local_date"] is not None)
            if not days:
                return
            # Store layout local_date=D/batch_id=N/attempt=X: a batch appends its
            # own folders and later reads only the folders of the days it touched,
            # so the listing does not grow with the number of batches run.
            (rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
             .write.mode("append").partitionBy("local_date", "batch_id", "attempt")
             .parquet(self.store_path))
        finally:
            rows.unpersist()
        # One glob over the touched days: a single path, so no separate listing job.
        touched = ",".join(d.isoformat() for d in days)
        store = (spark.read.option("basePath", self.store_path)
                 .parquet(f"{self.store_path}/local_date={{{touched}}}"))
        fresh = day_kpis(store)
        (fresh.write.mode("errorifexists")
         .parquet(f"{self.results_path}/batch_id={batch_id}/attempt={attempt}"))


def start_live_kpis(spark: SparkSession, events_path: str, schema, store_path: str,
                    results_path: str, checkpoint_path: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None, file_glob: str | None = None):
    """Start the stream over the files landing in ``events_path`` (a
    folder; ``file_glob`` picks the export's files when the folder holds
    other tables too).  Files in sub-folders (one per landed shard) are
    picked up too.  Returns the StreamingQuery."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(events_path)
    writer = (stream.writeStream.foreachBatch(LiveKpiSink(store_path, results_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    """The current KPIs: per day, the row written by the latest batch."""
    rows = spark.read.parquet(results_path)
    metrics = [c for c in RESULT_COLUMNS if c != "local_date"]
    best = F.max_by(F.struct(*metrics), F.struct("batch_id", "attempt")).alias("_m")
    return rows.groupBy("local_date").agg(best).select(
        "local_date", *[F.col(f"_m.{c}").alias(c) for c in metrics])
