"""Working on whole texts inside Arrow batches.

``map_texts`` is the bridge between Spark and the per-text helpers: it hands a
batch of texts, as UTF-8 bytes, to a function and puts the columns it returns
beside the row they came from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Folds A-Z to a-z and turns every ASCII character but letters and digits into a space;
#: bytes of other characters stay, so UTF-8 sequences remain whole.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: Text that is handed to an operator at a time, so that its results stay small beside the batch.
PART_BYTES = 4_000_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(FOLD).split()


#: Rows in an Arrow batch at most: texts are long, and a batch is held several times while it is worked on.
BATCH_ROWS = 2_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Lowers the session's batch size to ``BATCH_ROWS``; a lower setting stays."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def parts_of(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that have about ``most`` bytes together."""
    start = held = 0
    for i, size in enumerate(sizes):
        held += size
        if held >= most:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(
    df: DataFrame,
    text: str,
    keep: list[str],
    fields: list[StructField],
    make: Callable[[], Callable[[list[bytes]], tuple]],
) -> DataFrame:
    """The columns ``keep`` of each row with ``fields`` computed from its text.

    ``make`` runs once in each task and returns the function that turns a list
    of texts (null: empty) into one list or array per field. Every row gives
    exactly one row. The result has the columns ``row`` (a struct of ``keep``)
    and ``made`` (a struct of ``fields``), so no name can clash.
    """
    prefer_small_batches(df.sparkSession)
    source = df.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"),
    )
    made = StructType(fields)
    types = [to_arrow_type(f.dataType) for f in fields]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for whole in batches:
            for start, end in parts_of(pc.binary_length(whole.column(1)).to_pylist(), PART_BYTES):
                batch = whole.slice(start, end - start)
                columns = work(batch.column(1).to_pylist())
                arrays = [pa.array(values, type=kind) for values, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.StructArray.from_arrays(arrays, names=names)], names=["row", "made"]
                )

    schema = StructType([source.schema["row"], StructField("made", made, False)])
    return source.mapInArrow(run, schema)


def window_classes(ids: np.ndarray, width: int) -> np.ndarray:
    """For each start of a window of ``width`` ids a number that equal windows, and only they, share.

    Classes of short windows are paired into classes of longer ones, so the
    comparison is exact and takes log2(width) sorts.
    """
    if len(ids) < width:
        return np.empty(0, dtype=np.int64)
    classes, span = np.asarray(ids, dtype=np.int64), 1
    while span < width:
        step = min(span, width - span)
        left, right = classes[:-step], classes[step:]
        classes = np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]
        span += step
    return classes


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(length + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(np.asarray(starts) + width, length), -1)
    return np.cumsum(steps[:-1]) > 0
