"""Structured Streaming jobs: change-feed upserts, feed landing, acknowledgements, delivery loop.

All use ``foreachBatch`` with a checkpoint. Each micro-batch publishes the next version of a store, which other jobs
may have written to before, and the commit names the query and the batch. A batch that is replayed after
a failure is recognised by them and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_of(batch: DataFrame) -> str:
    """The id of the streaming query that runs this micro-batch; its checkpoint keeps the id across restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
