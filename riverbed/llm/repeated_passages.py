"""Cut out every passage of 200 bytes or more that also stands somewhere else in the corpus.

The 100-byte string with the smallest hash is the core of a 200-byte window, so equal
windows have equal cores wherever they stand.  Neighbouring windows mostly share
their core and travel as one piece, keyed by the bytes that all of them have.  A piece whose key is nowhere else repeats nothing.  One
that is found again as a whole repeats in all of its windows.  Only the pieces between,
at the edges of repeated passages, go into an index: a Burrows-Wheeler transform,
compressed to runs.  Where runs meet, sampled neighbours give the longest match; streamed
along the text, it loses one byte per step until the next sample.

A key that stands in very many different surroundings would fill one index; the windows
of its pieces are counted by their digests instead, which gives the same spans.

Keys spread the pieces over the cluster.  No step holds all texts, all copies of a text or
all places of a passage in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import saved, slices, text_bytes
from riverbed.llm.near_duplicates import _mix
from riverbed.sources.tables import read_table

LENGTH, CORE = 200, 100
#: Windows in a piece at most.  A piece then has fewer than 256 bytes, as the index expects.
WINDOWS = 51
#: Bits of the sieve that spares most keys a shuffle.  It has this size at any scale; wrongly kept keys only cost time.
SIEVE_BITS = 1 << 26
#: Text bytes that are indexed in one go, unless one key has more.
INDEX_BYTES = 1_000_000
#: Different pieces of one key that are indexed together; keys with more are compared window by window.
INDEX_PIECES = 1000
#: Text bytes that are cut into pieces in one go, unless a single text is longer: what numpy makes of them fits a core's cache.
CUT_BYTES = 100_000

_BYTE = _mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _best(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    return choose(values[:size - width], values[width - size:]) if width > size else values


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors: the digest of bytes a to b is ``_mix((total[b] - total[a]) * ahead[a])``."""
    total = np.cumsum(_BYTE[data] * _powers(_BACK, len(data)), dtype=np.uint64)
    return np.concatenate([np.zeros(1, np.uint64), total]), _powers(_BASE, len(data) + 1)


def pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts laid end to end into pieces: text number, first byte in it, windows, key and print of the whole piece."""
    n = len(data)
    if n < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    total, ahead = _sums(data)
    cores = _mix((total[CORE:] - total[:-CORE]) * ahead[:n - CORE + 1])
    reach = LENGTH - CORE + 1
    least = _best(np.minimum, cores, reach)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, ends[:-1], 1)
    np.add.at(change, np.maximum(ends[1:] - LENGTH + 1, ends[:-1]), -1)
    window = np.flatnonzero(np.cumsum(change)[:len(least)] > 0)  # those that do not cross into the next text
    # Where each window's least core stands (the first one, if text repeats itself).
    around = np.zeros(reach - 1, np.uint64)
    lowest = _best(np.maximum, np.concatenate([around, least, around]), reach) == cores
    chosen = np.flatnonzero(lowest)
    at = (np.cumsum(lowest) - lowest)[window]  # how many of them stand before the window
    sought, values = least[window], cores[chosen]
    wrong = np.flatnonzero(values[at] != sought)
    while len(wrong):
        at[wrong] += 1
        wrong = wrong[values[at[wrong]] != sought[wrong]]
    core = chosen[at]
    part = (core - window) // WINDOWS
    fresh = np.append(True, (np.diff(window) > 1) | (np.diff(core) > 0) | (np.diff(part) != 0))
    first = np.flatnonzero(fresh)
    windows = np.diff(np.append(first, len(window)))
    begin, core, part = window[first], core[first], part[first]
    text = np.searchsorted(ends, begin, side="right") - 1

    def digest(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mix((total[stop] - total[start]) * ahead[start])

    # All windows of this part share these bytes, wherever the core stands and however many of them there are.
    nearest = part * WINDOWS
    farthest = np.minimum(nearest + WINDOWS, reach) - 1
    key = _mix(digest(core - nearest, core - farthest + LENGTH) + part.astype(np.uint64))
    print_ = _mix(digest(begin, begin + windows + LENGTH - 1) + windows.astype(np.uint64))
    return text, begin - ends[text], windows, key, print_


def _piece_rows(texts: DataFrame, sieve=None) -> DataFrame:
    """The pieces of all texts (id, body), or those that pass the sieve."""
    schema = "id long, first long, windows int, key long, print long"

    def cut(batches):
        bits = sieve.value if sieve is not None else None
        for batch in batches:
            for part in slices(batch, "body", CUT_BYTES):
                text, first, windows, key, print_ = pieces(*text_bytes(part.column("body")))
                if bits is not None:
                    at = key & np.uint64(SIEVE_BITS - 1)
                    keep = np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                    text, first, windows, key, print_ = (x[keep] for x in (text, first, windows, key, print_))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), pa.array(first), pa.array(windows, pa.int32()),
                     pa.array(key.view(np.int64)), pa.array(print_.view(np.int64))],
                    names=["id", "first", "windows", "key", "print"])

    return texts.mapInArrow(cut, schema)


def _sieve(keys: DataFrame) -> np.ndarray:
    """A bit for each key's low bits.  However many keys there are, ``SIEVE_BITS`` / 64 rows at most reach the driver."""
    place = F.col("key").bitwiseAND(F.lit(SIEVE_BITS - 1))
    words = (keys.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, int(key & 63))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(SIEVE_BITS // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint8)


def longest_matches(data: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each window of each piece, how far its text also stands at another window, up to 255 bytes.

    ``data`` holds pieces of ``windows`` + 199 bytes end to end, from ``starts`` on.
    Matches may run into the next piece, but a window's 200 bytes are all in its own.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(2 * 256, np.uint8)]).astype(np.uint64)
    packed = np.zeros(n + 256, np.uint64)
    for k in range(8):
        packed = packed << np.uint64(8) | padded[k:k + n + 256]
    ranks, width = {}, 8
    rank = np.unique(packed, return_inverse=True)[1].astype(np.uint64)
    while True:
        ranks[width] = rank
        if width == 128:
            break
        joined = rank * np.uint64(n + 257)
        joined[:-width] += rank[width:]
        rank, width = np.unique(joined, return_inverse=True)[1].astype(np.uint64), 2 * width
    owner = np.repeat(np.arange(len(starts)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffix = starts[owner] + nth
    order = np.argsort(rank[suffix] * np.uint64(n + 257) + rank[suffix + 128], kind="stable")
    # The transform: the byte before each suffix in sorted order; pieces begin with a sign of their own.
    before = np.where(nth > 0, data[np.maximum(suffix - 1, 0)].astype(np.int64), -1 - owner)[order]
    ends = np.flatnonzero(before[1:] != before[:-1])  # the last suffix of each run but the final one
    a, b = order[ends], order[ends + 1]
    i, j, common = suffix[a].copy(), suffix[b].copy(), np.zeros(len(a), np.int64)
    for width in (128, 64, 32, 16, 8):
        same = ranks[width][i] == ranks[width][j]
        for x in (i, j, common):
            x[same] += width
    for _ in range(7):
        same = padded[i] == padded[j]
        same &= common < 255
        going = same if _ == 0 else going & same
        for x in (i, j, common):
            x[going] += 1
    sampled = np.zeros(len(owner), np.int64)
    np.maximum.at(sampled, a, common)
    np.maximum.at(sampled, b, common)
    # Streamed along the text, a match loses a byte per step; pieces are kept apart by a jump larger than any match.
    along = np.arange(len(owner)) + owner * 1024
    return np.maximum.accumulate(sampled + along) - along


def _indexed(contexts: DataFrame) -> DataFrame:
    """Repeated spans (id, first, last) of the pieces (key, id, first, windows, text), sorted by key in each partition."""
    def find(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        data, ends = text_bytes(table.column("text").combine_chunks())
        windows = table.column("windows").to_numpy().astype(np.int64)
        hit = longest_matches(data, ends[:-1], windows) >= LENGTH
        owner = np.repeat(np.arange(len(windows)), windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        fresh = hit & ~(np.append(False, hit[:-1]) & (nth > 0))
        close = hit & ~(np.append(hit[1:], False) & np.append(nth[1:] > 0, False))
        own = owner[fresh]
        first = table.column("first").to_numpy()[own]
        return pa.RecordBatch.from_arrays(
            [table.column("id").combine_chunks().take(pa.array(own)), pa.array(first + nth[fresh]),
             pa.array(first + nth[close] + LENGTH)], names=["id", "first", "last"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            edges = np.flatnonzero(np.diff(batch.column("key").to_numpy()))
            if size >= INDEX_BYTES and len(edges):  # all pieces of the last key wait for the next batch
                last = int(edges[-1]) + 1
                yield find([*held[:-1], batch.slice(0, last)])
                held, size = [batch.slice(last)], 0
        if held:
            yield find(held)

    return contexts.mapInArrow(run, "id long, first long, last long")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Bytes of the texts (id, body) that repeated windows cover: (id, first, last), which may overlap."""
    spark = texts.sparkSession
    keys = _piece_rows(texts).groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    sieve = spark.sparkContext.broadcast(_sieve(keys))
    rows = saved(_piece_rows(texts, sieve), "pieces")
    kinds = saved(rows.groupBy("key", "print").agg(F.count("*").alias("copies"), F.min(F.struct("id", "first")).alias("one")), "piece-kinds")
    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    again = kinds.where("copies > 1").select("key", "print")
    whole = rows.join(again, ["key", "print"]).select("id", "first", (F.col("first") + F.col("windows") + LENGTH - 1).alias("last"))
    # One piece of each kind stands for its copies.
    wanted = kinds.join(mixed, "key").select("one.id", F.col("kinds") > INDEX_PIECES, F.struct("one.first", "key").alias("at")).toDF("id", "common", "at")

    def chosen(common: bool) -> DataFrame:
        return texts.join(wanted.where(F.col("common") == common).groupBy("id").agg(F.collect_list("at").alias("wanted")), "id")

    contexts = chosen(False).mapInArrow(_contexts, "key long, id long, first long, windows int, text binary")
    windows = saved(chosen(True).mapInArrow(_window_digests, "digest long, id long, first long"), "common-windows")
    shared = windows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    single = windows.join(shared, "digest").select("id", "first", (F.col("first") + LENGTH).alias("last"))
    return whole.union(_indexed(contexts.repartition("key").sortWithinPartitions("key"))).union(single)


def _wanted_pieces(batches):
    """The wanted pieces of texts (id, body, wanted): ids, the texts' bytes, where each piece begins there and in its text, windows, keys."""
    for batch in batches:
        for part in slices(batch, "body", CUT_BYTES):
            data, ends = text_bytes(part.column("body"))
            text, first, windows, key, _ = pieces(data, ends)
            want = {(t, w["first"], w["key"]) for t, ws in enumerate(part.column("wanted").to_pylist()) for w in ws}
            keep = [k for k, x in enumerate(zip(text.tolist(), first.tolist(), key.view(np.int64).tolist())) if x in want]
            yield (part.column("id").take(pa.array(text[keep])), data, ends[text[keep]] + first[keep], first[keep],
                   windows[keep], key[keep].view(np.int64))


def _contexts(batches):
    for ids, data, begin, first, windows, key in _wanted_pieces(batches):
        text = [data[b:b + w + LENGTH - 1].tobytes() for b, w in zip(begin, windows)]
        yield pa.RecordBatch.from_arrays([pa.array(key), ids, pa.array(first), pa.array(windows, pa.int32()), pa.array(text, pa.binary())],
                                         names=["key", "id", "first", "windows", "text"])


def _window_digests(batches):
    for ids, data, begin, first, windows, _ in _wanted_pieces(batches):
        total, ahead = _sums(data)
        owner = np.repeat(np.arange(len(windows)), windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = begin[owner] + nth
        digest = _mix((total[at + LENGTH] - total[at]) * ahead[at])
        yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64)), ids.take(pa.array(owner)), pa.array(first[owner] + nth)],
                                         names=["digest", "id", "first"])


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", bytes_col: str = "kept_bytes",
                   spans_col: str = "removed") -> DataFrame:
    """Add the bytes that are left of each text, and the removed spans (first and last + 1, in bytes, in order).

    Texts are compared as UTF-8 bytes, and every copy of a repeated passage goes, the
    first one too.  Null and empty texts have nothing to remove and keep no bytes.  Ids
    are integers; rows that share one are joined to the spans of all of them, so ids must
    be unique.  Texts without an id are left whole.  Columns that have the name of a new one are replaced.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).where("id IS NOT NULL AND octet_length(body) >= 200")
    spans = repeated_spans(texts).groupBy("id").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("_repeated"))
    spans = saved(spans.withColumnRenamed("id", "_repeated_id"), "repeated-spans")
    kept = df.drop(*[c for c in (bytes_col, spans_col) if c.lower() != text_col.lower()])
    joined = kept.join(spans, F.col(id_col).cast("long") == F.col("_repeated_id"), "left").drop("_repeated_id")
    place = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
    schema = T.StructType([*kept.schema.fields, T.StructField(bytes_col, T.BinaryType()), T.StructField(spans_col, T.ArrayType(place))])

    others = len(kept.columns)

    def cut(batches):
        for batch in batches:
            left, gone = [], []
            for text, own in zip(batch.column(text_col).to_pylist(), batch.column("_repeated").to_pylist()):
                data, merged = (text or "").encode(), []
                for s in own or ():
                    if merged and s["first"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["last"])
                    else:
                        merged.append([s["first"], s["last"]])
                stops = [0, *(x for span in merged for x in span), len(data)]
                left.append(b"".join(data[a:b] for a, b in zip(stops[::2], stops[1::2])))
                gone.append([{"first": a, "last": b} for a, b in merged])
            rest = [batch.column(k) for k in range(others)]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(left, pa.binary()), pa.array(
                gone, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))], names=schema.names)

    return joined.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(documents).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
