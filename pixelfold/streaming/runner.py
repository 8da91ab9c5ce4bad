"""Start a streaming query and await its termination."""

import threading

from pyspark.sql.streaming import DataStreamWriter

from pixelfold.runtime import session_setting
from pixelfold.sources.results import ResultStore

# A low file open cost spreads small micro-batches across several cores. An explicit session value takes precedence.
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
OPEN_COST = "256k"

_QUERY_START_LOCK = threading.Lock()


def run(
    writer: DataStreamWriter, results: ResultStore, every: str | None = None
) -> None:
    """Process all available input and return. With a trigger interval such as '1 minute', run until stopped."""
    spark = results.spark
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A streaming query copies the session config when it starts.
    with _QUERY_START_LOCK, session_setting(
        spark, OPEN_COST_SETTING, spark.conf.get(OPEN_COST_SETTING, OPEN_COST)
    ):
        query = (
            writer.option("checkpointLocation", f"{results.path}/progress")
            .trigger(**trigger)
            .start()
        )
    query.awaitTermination()
