"""The screening job as one streaming query.

    raw messages -+- rejected ------------------------------------> dead letters
                  +- parsed -> flags -+- any flag -> rule alert --+-> alert log (by batch) -> alert table view
                  |                   +- no flag  -> clean row ---+-> clean log (by batch) -> clean table view
                  |                   +- eligible -> velocity state -> count changed -> velocity alert
                  +-> alert messages (JSON, per batch)

The three branches are unioned into one stream, so a single query with a
single checkpoint feeds every sink.  Each micro-batch is persisted once
and written into partitions named by its batch id, so a batch replayed
after a failure replaces exactly its own output.  Late or future claimed
times are flags, never a reason to drop a row: the watermark is on
arrival and only bounds the velocity state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txscreen.config import VELOCITY_FRAUD, ScreenConfig
from txscreen.functions.rules import FLAG_COLUMNS
from txscreen.operators import screening as S
from txscreen.schemas import FRAUD_RECORDS
from txscreen.sources import sinks as K
from txscreen.sources.wire import dead_letters, parse_wire
from txscreen.streaming.velocity import PAYLOAD, few_state_partitions, final_counts, velocity_updates

ROW_COLUMNS = ["record_id", "arrival_ms", "transaction_id", "account_id", "amount", "currency", "merchant",
               "merchant_category", "ts", "location_country", "card_type", "is_online"]


def screen_stream(raw: DataFrame, cfg: ScreenConfig = ScreenConfig(), lateness: str = "15 minutes",
                  payload: list[str] = PAYLOAD) -> DataFrame:
    """Union of screened rows, velocity count updates and rejected messages, tagged by ``_kind``.

    ``payload`` names the columns that velocity updates carry beside their count.
    """
    flagged = S.add_flags(S.normalize(parse_wire(raw, dedupe=False)), cfg)
    rows = flagged.select(F.lit("row").alias("_kind"), *ROW_COLUMNS, *FLAG_COLUMNS)
    vel = velocity_updates(flagged, cfg, lateness, payload).select(
        F.lit("velocity").alias("_kind"), "record_id", "arrival_ms", "account_id", *payload, "tx_count_window")
    dead = dead_letters(raw, dedupe=False).select(
        F.lit("dead").alias("_kind"), "record_id", "partition", "offset", "msg_key", "value", "broker_ts")
    return rows.unionByName(vel, allowMissingColumns=True).unionByName(dead, allowMissingColumns=True)


def count_log(tagged: DataFrame) -> DataFrame:
    """Every count that the state gave out, and the rows that came too late for one (see ``final_counts``)."""
    return tagged.where(F.col("_kind") == "velocity").select("record_id", "account_id", "arrival_ms", *PAYLOAD, "tx_count_window")


class ScreenSinks:
    """Folders of the stream's outputs under one root."""

    def __init__(self, root: str):
        self.alerts = os.path.join(root, "fraud_records")
        self.clean = os.path.join(root, "valid_transactions")
        self.dead = os.path.join(root, "dead_letters")
        self.messages = os.path.join(root, "alert_messages")
        self.counts = os.path.join(root, "velocity_counts")

    def write_batch(self, cfg: ScreenConfig):
        def write(batch: DataFrame, batch_id: int) -> None:
            # Copies of a message are dropped once for all outputs.
            batch = batch.dropDuplicates(["_kind", "record_id"]).persist()
            try:
                rows = batch.where(F.col("_kind") == "row")
                rows = rows.withColumn("tx_count_window", F.lit(None).cast("bigint"))
                rule = S.screen_alerts(rows, cfg)
                vel = batch.where((F.col("_kind") == "velocity") & (F.col("tx_count_window") > cfg.max_tx))
                vel = vel.withColumns({c: F.lit(False) for c in FLAG_COLUMNS})
                alerts = rule.unionByName(S.screen_alerts(vel, cfg))
                K.write_batch(alerts, self.alerts, batch_id)
                K.write_batch(K.alert_messages(alerts), self.messages, batch_id)
                clean = rows.where(~S.scoring.any_flag()).select(*S.clean_projection())
                K.write_batch(clean, self.clean, batch_id)
                dead = batch.where(F.col("_kind") == "dead").select(
                    "record_id", "partition", "offset", "msg_key", "value", "broker_ts")
                K.write_batch(dead, self.dead, batch_id)
                K.write_batch(count_log(batch), self.counts, batch_id)
            finally:
                batch.unpersist()
        return write

    def alert_table(self, spark: SparkSession, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
        """One row per alert id, with the record id.

        Rule alerts are as written by their newest batch.  Velocity alerts
        follow the final counts, which include rows that came too late for
        the stream's state.
        """
        fast = final_counts(spark.read.parquet(self.counts), cfg).where(F.col("tx_count_window") > cfg.max_tx)
        velocity = S.screen_alerts(fast.withColumns({c: F.lit(False) for c in FLAG_COLUMNS}), cfg)
        # The schema is given because a stream without alerts leaves an empty folder.
        written = T.StructType([T.StructField("record_id", T.LongType()), *FRAUD_RECORDS.fields,
                                T.StructField("batch_id", T.LongType())])
        log = spark.read.schema(written).parquet(self.alerts).where(F.col("fraud_type") != VELOCITY_FRAUD)
        cols = [c for c in S.ALERT_OUTPUT if c != "fraud_id"]
        agg = log.groupBy("fraud_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
        return agg.select(*[F.col(f"_v.{c}").alias(c) if c != "fraud_id" else F.col("fraud_id")
                            for c in S.ALERT_OUTPUT]).unionByName(velocity)

    def clean_table(self, spark: SparkSession) -> DataFrame:
        return K.latest_clean_view(spark.read.parquet(self.clean))


def run_screen(stream: DataFrame, sinks: ScreenSinks, checkpoint: str, cfg: ScreenConfig = ScreenConfig(),
               lateness: str = "15 minutes", trigger: dict | None = None):
    """Starts the streaming screen; ``trigger`` defaults to processing everything available and stopping."""
    with few_state_partitions(stream.sparkSession):
        q = (screen_stream(stream, cfg, lateness).writeStream
             .foreachBatch(sinks.write_batch(cfg))
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    return q
