"""Replay a stored table as a stream, for backfills and for testing streams against known data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from figuremill.functions.periods import seconds_since_epoch
from figuremill.sources.filesystem import FileSystem
from figuremill.sources.scratch import scratch_path

NUM_REPLAY_BATCHES = 3


class Replay:
    """Split a table into batches of similar size that are moved to ``inbox`` in chronological order."""

    def __init__(
        self, df: DataFrame, time_column: str, n_batches: int = NUM_REPLAY_BATCHES
    ):
        replay_dir = scratch_path(df.sparkSession, "replay")
        self.inbox = f"{replay_dir}/inbox"
        self.n_waves = n_batches
        self._held = f"{replay_dir}/held"
        self._files = FileSystem(df.sparkSession, replay_dir)
        self._files.make_folder(self.inbox)

        epoch_seconds = seconds_since_epoch(F.col(time_column))
        percentiles = [
            batch_index / n_batches for batch_index in range(1, n_batches + 1)
        ]
        upper_bounds = (
            df.agg(F.percentile_approx(epoch_seconds, percentiles, 100)).first()[0]
            or []
        )
        batch_index = sum(
            ((epoch_seconds > bound).cast("int") for bound in upper_bounds[:-1]),
            F.lit(0),
        )
        df.withColumn("wave", F.zeroifnull(batch_index)).write.partitionBy(
            "wave"
        ).parquet(self._held)

    def release(self, batch_index: int) -> None:
        """Move a batch's staged files, if any, to the input directory."""
        staged_path = f"{self._held}/wave={batch_index}"
        if self._files.exists(staged_path):
            self._files.move(staged_path, f"{self.inbox}/{batch_index}")


def run_replays(start_query: Callable[[], StreamingQuery], *replays: Replay) -> None:
    """Release each batch in turn, then resume the query from its checkpoint and wait for it to terminate."""
    for batch_index in range(max(replay.n_waves for replay in replays)):
        for replay in replays:
            replay.release(batch_index)
        start_query().awaitTermination()
