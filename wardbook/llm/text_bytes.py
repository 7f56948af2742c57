"""Read the UTF-8 bytes of a text column without making Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 1000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Let the session send at most ``ROWS_AT_ONCE`` rows to Python at once, and return ``docs``.

    Spark's default of 10,000 rows is meant for numbers; with whole texts, each
    batch would take many megabytes in the executor and again in its Python worker.  A lower
    setting of the session stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= ROWS_AT_ONCE:
        conf.set(setting, str(ROWS_AT_ONCE))
    return docs


def utf8_slices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null text is empty.

    Text i is ``data[offsets[i]:offsets[i + 1]]``.  Arrow keeps a column's
    text in one buffer, so this copies nothing unless a null hides bytes.

    Arrow first gives back what earlier batches have freed.  It would keep it otherwise, also while
    the Python worker waits for its next task, and that memory counts for the executor.
    """
    pa.default_memory_pool().release_unused()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), bounds


def blocks_of_bytes(offsets: np.ndarray, most: int):
    """Split rows into runs of about ``most`` bytes, so that work arrays stay small.

    Yields (first row, row after the last).  A text longer than ``most`` is a run of its own.
    """
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last
