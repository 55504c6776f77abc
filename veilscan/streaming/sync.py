"""Tag sync run continuously: each micro-batch of column verdicts is synced as it arrives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from veilscan.operators.tagging import tag_requests
from veilscan.plans.sync import TagSync
from veilscan.streaming.sources import KeyedLog

OUTCOME_KEY = ["type_name", "name_key"]


def start_tag_sync(
    verdict_stream: DataFrame,
    sync_for_batch: Callable[[int], TagSync],
    outcomes: KeyedLog,
    checkpoint: str,
    trigger=None,
):
    """Sync the tag requests of each batch of verdicts and log their outcomes.

    ``sync_for_batch(batch_id)`` must give the same run id for the same batch,
    so a batch replayed after a failure reads back the replies it already
    received instead of posting again. A table flagged again by a later batch
    is found already tagged in the tag log and skipped.
    """

    def each_batch(verdicts: DataFrame, batch_id: int) -> None:
        outcome = sync_for_batch(batch_id).run(tag_requests(verdicts))
        outcomes.write_batch(outcome, batch_id)

    writer = (verdict_stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
