"""Customer history advanced by extracts arriving on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import history
from ledgerlens.plans.staging import stage_customer
from ledgerlens.sources.feeds import CUSTOMER_FEED, SCHEMAS
from ledgerlens.streaming.landing import landing_stream, run_available


class CustomerHistoryStream:
    """Each micro-batch carries whole extracts; each extract is merged into
    the persisted history as one run.  A replayed or re-delivered extract is
    not later than the newest applied run, so it changes nothing."""

    def __init__(self, spark: SparkSession, store_path: str):
        self.spark = spark
        self.store = history.customer_store(spark, store_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        extracts = sorted(r.extract_date for r in batch.select("extract_date").distinct().collect())
        staged = stage_customer(batch)
        for extract in extracts:
            self.store.apply(history.customer_extract(staged, extract), history.run_time(extract))

    def run(self, landing_dir: str, checkpoint_dir: str) -> None:
        stream = landing_stream(self.spark, landing_dir, SCHEMAS[CUSTOMER_FEED])
        run_available(stream.writeStream.foreachBatch(self.process), checkpoint_dir)

    def result(self) -> DataFrame:
        return self.store.read()
