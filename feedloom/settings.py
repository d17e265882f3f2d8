"""Tuning settings read from the Spark conf. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target rows per task within an ordered group; larger inputs are split into blocks of about this size.
ROWS_PER_BLOCK = Setting("spark.feedloom.rowsPerBlock", 250_000)

# Number of entry positions in a file that are processed together; longer files are split into segments of this size.
ENTRIES_PER_SEGMENT = Setting("spark.feedloom.entriesPerSegment", 1024)

# Target bytes of fetched bodies per parse task; larger inputs are distributed across more tasks.
BYTES_PER_TASK = Setting("spark.feedloom.bytesPerTask", 64 * 1024 * 1024)

# Maximum measured size at which a lookup table is broadcast to the scan it filters.
MAX_BROADCAST_BYTES = Setting("spark.feedloom.maxBroadcastBytes", 32 * 1024 * 1024)
