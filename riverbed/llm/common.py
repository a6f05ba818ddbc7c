"""What several operators share: Arrow text batches, label folds, bounded samples, saved steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.session import shared_path

#: Text bytes that one call of a text function gets at most, unless a single text is longer.
SLICE_BYTES = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes laid end to end, and the n + 1 offsets where they begin and end.  A null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` text bytes, however long single texts are."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_text_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                      start: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """Add the columns ``fields``, which a vectorised function derives from each text.

    ``start`` runs once a task and returns the function, which gets an Arrow array
    of texts and returns one array for each field.  Columns of ``df`` that have
    the name of a new one are replaced; all others are kept as they are.
    """
    clashing = [f.name for f in fields if f.name.lower() != text_col.lower()]
    kept = df.drop(*clashing)
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches):
        function = start()
        for batch in batches:
            for part in slices(batch, text_col):
                made = function(part.column(text_col))
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=schema.names)
            pa.default_memory_pool().release_unused()  # Spark keeps idle Python workers, and they would keep this memory

    return kept.mapInArrow(run, schema)


def fold(doc_id: str, parts: int) -> Column:
    """The fold of a row, from 0 to ``parts`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of ``key``; all of them if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1_000_000))
                    < int(1_000_000 * rows / total))


def sample_by_label(df: DataFrame, key: str, label_col: str, rows: int, even: float = 1.0) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of ``key``, in which rare labels are not lost.

    The part ``even`` of the bound is split evenly between the labels.  A label with fewer
    rows than that is taken whole; what is left of the bound goes to the others by their size.
    """
    counts = {row[0]: row[1] for row in df.groupBy(label_col).agg(F.count("*")).collect()}
    if sum(counts.values()) <= rows:
        return df
    own, share, above = even * rows / len(counts), 0.0, 1.0
    for _ in range(60):  # halves the range in which the largest share lies that keeps to the bound
        middle = (share + above) / 2
        if sum(min(n, max(own, middle * n)) for n in counts.values()) <= rows:
            share = middle
        else:
            above = middle
    kind = df.schema[label_col].dataType
    limits = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, max(own / n, share)))])
    limits = limits.cast(T.MapType(kind, T.DoubleType()))
    place = F.xxhash64(F.col(key).cast("string"), F.lit("sample")) / F.lit(2.0 ** 64) + 0.5
    return df.where(place <= limits[F.col(label_col)])


def in_cells(members: DataFrame, size_col: str, limit: int, draw: Column) -> DataFrame:
    """Deal the members of each group to cells, so that all of them meet while no cell holds many more than ``2 * limit``.

    ``size_col`` holds the size of a row's group.  A group beyond ``limit`` is cut into blocks by
    the hash ``draw``, and each block asks every block in a cell of its own.  The columns
    ``cell``, ``asks`` and ``listed`` are added; each member asks each other one in exactly one cell.
    """
    blocks = F.ceil(F.col(size_col) / limit).cast("long")
    own = F.pmod(draw, blocks)

    def cell(row: Column, column: Column, asks: Column, listed: Column) -> Column:
        return F.struct((row * blocks + column).alias("cell"), asks.alias("asks"), listed.alias("listed"))

    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    asking = F.transform(every, lambda b: cell(own, b, F.lit(True), b == own))
    answering = F.transform(F.filter(every, lambda b: b != own), lambda b: cell(b, own, F.lit(False), F.lit(True)))
    return members.withColumn("_cell", F.explode(F.concat(asking, answering))).select(*members.columns, "_cell.*")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut a stream that is sorted by ``keys`` into its groups.  Only one group and one batch are held at a time."""
    waiting: list[pa.RecordBatch] = []

    def key(batch: pa.RecordBatch, row: int) -> list:
        return [batch.column(k)[row].as_py() for k in keys]

    def joined() -> pa.RecordBatch:
        return waiting[0] if len(waiting) == 1 else pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows - 1, bool)
        for column in map(batch.column, keys):
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if waiting and (start or key(waiting[-1], 0) != key(batch, 0)):
                yield joined()
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield joined()
