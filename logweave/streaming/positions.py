"""An index of loaded line positions, so that re-sent lines load once.

A re-sent line repeats its ``arrived_at``.  Positions are therefore kept in
folders by hour of arrival, and a micro-batch lists and reads only the hours it
holds itself: the cost does not grow with the history, and a file that lands
days late is still compared with all that arrived in its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logweave.operators.lines import POSITION
from logweave.sources.store import BATCH_COLUMN, with_batches, write_batch

HOUR = "arrived_hour"
POSITIONS_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType()), StructField(HOUR, StringType())]
)


def positions_path(checkpoint_dir: str) -> str:
    """Where a stream with this checkpoint keeps its index."""
    return f"{checkpoint_dir.rstrip('/')}-positions"


def not_loaded(lines: DataFrame, index_path: str, batch_id: str) -> DataFrame:
    """The rows of ``lines`` whose positions no other batch has loaded; enters them under ``batch_id``.

    A replayed batch ignores its own entries and writes them anew, so it finds
    the same rows as before.
    """
    spark = lines.sparkSession
    dated = lines.withColumn(HOUR, F.date_format("arrived_at", "yyyy-MM-dd-HH"))
    hours = [r[0] for r in dated.select(HOUR).distinct().collect()]
    loaded = with_batches(spark, index_path, POSITIONS_SCHEMA, f"{HOUR}={{{','.join(hours)}}}").where(F.col(BATCH_COLUMN) != batch_id)
    new = dated.join(loaded.select(*POSITION, HOUR), [*POSITION, HOUR], "left_anti")
    write_batch(new.select(*POSITION, HOUR).distinct(), index_path, batch_id, partition_by=(HOUR,))
    return new.select(*lines.columns)
