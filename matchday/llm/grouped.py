"""How rows reach Python: in small batches, and group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


#: Rows of whole texts that Python gets at once.
BATCH_ROWS = 250


def small_batches(spark: SparkSession) -> None:
    """Make ``spark`` hand rows to Python in batches of ``BATCH_ROWS`` at most.

    Spark's default of 10,000 suits numbers; whole texts would take hundreds of
    megabytes a task. The setting stays, as plans read it only when they run.
    """
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in pieces that never cut a key in two."""
    held: list[pa.RecordBatch] = []  # these end with the last key seen so far

    def joined() -> Iterator[pa.Table]:
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            held.append(batch.slice(0, last))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[-1]):
            yield from joined()
            held = []
        held.append(batch.slice(last))
    yield from joined()
