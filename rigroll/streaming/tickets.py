"""Collection driven by a stream of ticket requests.

Each micro-batch of requests is answered against the issue export and the
fetch outcomes (prepared once, before the stream starts), its results are
written under the batch id, and its landing writes are applied to the
landing folder.  A winners table remembers the last write of every landed
name by (request position, list position), so a file is only replaced by a
later write even if batches arrive out of order.  It is kept in buckets of the
landed name, of which a batch reads and rewrites only its own.  The state
after the last batch is recorded, which makes re-delivered batches no-ops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.operators import tickets as T
from rigroll.plans import collect as C
from rigroll.sources import buckets as B
from rigroll.sources import versions


class StreamingCollection:
    def __init__(self, spark: SparkSession, inp: C.CollectionInputs, out_dir: str):
        self.spark = spark
        self.inp = inp
        self.out_dir = out_dir
        self.progress = f"{out_dir}/_progress"

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        """Answer one batch of requests; returns False when it was already answered."""
        state = versions.read_latest(self.spark, self.progress)
        last = None if state is None else state.first()
        if last is not None and batch_id <= last.batch:
            return False
        run = f"b{batch_id:09d}-{uuid.uuid4().hex[:12]}"
        requests = T.normalize_keys(batch)
        results_path = f"{self.out_dir}/ticket_results/{run}"
        C.results_of(self.inp, requests).write.mode("errorifexists").parquet(results_path)
        mine = C.persist(C.winners_of(self.inp, requests), f"{self.out_dir}/_work/winners-{run}")
        buckets = B.Buckets() if last is None else B.Buckets(**last.buckets.asDict())
        count, hit, old = buckets.touched(mine, "landed_name", mine.count())
        table = f"{self.out_dir}/winners"
        known = B.read_buckets(self.spark, table, mine.schema, old)
        k = known.select("landed_name", F.struct("last_req_pos", "att_pos").alias("_known"))
        newer = (
            mine.join(k, "landed_name", "left")
            .where(F.col("_known").isNull() | (F.struct("last_req_pos", "att_pos") > F.col("_known")))
            .drop("_known")
        )
        winners = known.join(newer.select("landed_name"), "landed_name", "left_anti").unionByName(newer)
        B.write_buckets(winners, table, run, "landed_name", count, spread="landed_name")
        C.land(self.inp, newer, f"{self.out_dir}/landing")
        more = B.read_buckets(self.spark, table, mine.schema, B.Buckets(count, 0, {b: run for b in hit})).count()
        buckets = buckets.rewritten(count, hit, run, more - known.count())
        versions.write_version(
            self.spark.createDataFrame(
                [(batch_id, results_path, (buckets.count, buckets.rows, buckets.runs))],
                f"batch long, results string, buckets {B.SCHEMA}",
            ),
            self.progress,
        )
        return True

    def results(self) -> DataFrame:
        """Results of every recorded batch."""
        paths = [r.results for r in versions.read_all(self.spark, self.progress).select("results").collect()]
        return self.spark.read.parquet(*sorted(paths))


def run_collection_stream(stream: DataFrame, inp: C.CollectionInputs, out_dir: str) -> DataFrame:
    """Process every available request of ``stream``; returns all results so far."""
    job = StreamingCollection(stream.sparkSession, inp, out_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: job.apply(df, batch_id))
        .option("checkpointLocation", f"{out_dir}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job.results()
