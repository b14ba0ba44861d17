"""Base class for streaming jobs, covering the file source, checkpointing and query startup."""

import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from closebell.market.view import Market
from closebell.schemas import FEED_SCHEMAS
from closebell.sources.feeds import feed_path
from closebell.sources.files import is_folder, size_in_bytes

_MAX_BATCH_BYTES = 64 << 30

# Files aren't split across batches, so the size limit needs headroom above the average batch size.
_BATCH_HEADROOM_FACTOR = 1.2


class StreamingJob(ABC):
    """Applies a feed in micro-batches to tables stored in the same directory as the stream's checkpoint.

    Each table uses the batch ID as its version, which makes writes idempotent. If Spark replays a batch after a
    restart, tables that already committed it skip it and the others apply it.

    Attributes:
        feed: The name of the feed that the job reads.
        columns: The feed columns that the job requires.
    """

    feed: ClassVar[str] = "quotes_raw"
    columns: ClassVar[tuple[str, ...]] = (
        "src_seq",
        "date",
        "ticker",
        "close",
        "volume",
    )

    def __init__(self, market: Market, folder: str):
        self.market = market
        self.spark = market.spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self,
        landing_path: str,
        batch_bytes: int = _MAX_BATCH_BYTES,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming unprocessed Parquet files from ``landing_path``, about ``batch_bytes`` per batch.

        With a trigger ``interval`` such as ``"5 minutes"``, the query keeps polling for new files. Otherwise it stops
        after processing the available files.
        """
        schema = StructType([FEED_SCHEMAS[self.feed][name] for name in self.columns])
        # By default Spark ignores files over a week older than the newest, which could skip files copied in late.
        options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
        stream = (
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(landing_path)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(
        self, n_batches: int = 3, landing_path: str | None = None
    ) -> DataFrame:
        """Process the available files in ``landing_path`` (by default, the market's feed) and return the result.

        Uses about ``n_batches`` batches, or more if needed to keep each within 64 GB.
        """
        landing_path = landing_path or feed_path(self.market.source, self.feed)
        batch_bytes = math.ceil(
            _BATCH_HEADROOM_FACTOR * size_in_bytes(self.spark, landing_path) / n_batches
        )
        if not is_folder(self.spark, landing_path):
            # The streaming file source rejects a single file path but accepts a glob that matches one file.
            landing_path = f"{landing_path[:-1]}[{landing_path[-1]}]"
        self.start(
            landing_path, min(max(batch_bytes, 1), _MAX_BATCH_BYTES)
        ).awaitTermination()
        return self.result()
