"""State for the behaviour log: the new-visitor flag and first visits per day.

Only claims (``is_new`` exactly "1") reach the flag's state; every other line passes
through untouched, so state holds the name of each device that has ever claimed.
Python is called for groups of devices, not for each one: a call costs far more than a device.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.functions.numbers import unix_day_ms
from riverbed.operators import behaviour as b

# The state functions below run in Python workers; ship their code with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLAIM_OUT = "seq long, mid string, value string, arrived_at timestamp, is_new string"
CLAIM_STATE = "seen array<string>"
#: Groups that devices are dealt to.  A micro-batch rewrites the state of the groups in which a device claims for the
#: first time.  The number belongs to the state: with another one, a job needs a new checkpoint.
DEVICE_GROUPS = 1024


def decide_claims(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per device and micro-batch: the smallest-seq claim keeps "1" unless one was seen before.

    The order is by seq across all chunks of the group, not by chunk order.  Only the claims that
    may still be a device's first are held back, so a device with many claims takes no memory.
    """
    seen = set(state.get[0]) if state.exists else set()
    new: set[str] = set()
    firsts = None
    for chunk in chunks:
        chunk = chunk[["seq", "mid", "value", "arrived_at"]]
        if seen:
            known = chunk["mid"].isin(seen)
            yield chunk[known].assign(is_new="0")
            chunk = chunk[~known]
        new.update(chunk["mid"])
        waiting = chunk if firsts is None else pd.concat([firsts, chunk], ignore_index=True)
        first = waiting["seq"] == waiting.groupby("mid")["seq"].transform("min")
        yield waiting[~first].assign(is_new="0")
        firsts = waiting[first]
    yield firsts.assign(is_new="1")
    if new:
        state.update((sorted(seen | new),))


def corrected_lines(lines: DataFrame) -> DataFrame:
    """Clean lines of a stream with ``is_new`` corrected across micro-batches and restarts."""
    others = b.clean(b.parse_lines(lines)).where(~F.col("claim")).withColumn("is_new", F.col("is_new_in"))
    # A claim's text holds "1" as it is or with an escape; no other line need be parsed to find the claims.
    may_claim = F.col("value").contains('"1"') | F.col("value").contains("\\")
    parsed = b.clean(b.parse_lines(lines.where(may_claim)))
    group = F.pmod(F.xxhash64("mid"), F.lit(DEVICE_GROUPS)).alias("device_group")
    claims = (parsed.where(F.col("claim")).select("seq", "mid", "value", "arrived_at", group)
              .groupBy("device_group")
              .applyInPandasWithState(decide_claims, CLAIM_OUT, CLAIM_STATE, "append",
                                      GroupStateTimeout.NoTimeout))
    decided = b.parse_lines(claims.select("seq", "value", "arrived_at", "is_new"))
    return others.unionByName(decided.select(*others.columns))


FIRST_OUT = "mid string, day date, seq long, page_id string"


def smallest_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest-seq entry of each (device, day) in a partition."""
    best: dict[tuple, tuple] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for mid, day, seq, page_id in zip(*(column.to_pylist() for column in batch.columns)):
            held = best.get((mid, day))
            if held is None or (seq is not None and (held[0] is None or seq < held[0])):
                best[mid, day] = seq, page_id
    if best:
        rows = [(*key, *entry) for key, entry in best.items()]
        for start in range(0, len(rows), 10_000):
            columns = zip(*rows[start:start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def first_visits(lines: DataFrame) -> DataFrame:
    """First entry page view per (device, UTC day), emitted once.

    Entries are clean page lines without ``page.last_page_id`` and with an
    integer ``ts``.  One flag per pair is kept for good: a line may come late by any
    time, and a wrong time far ahead must not close earlier days.
    """
    parsed = b.clean(b.parse_lines(lines))
    entries = (parsed.where(~F.col("is_start") & F.col("last_page_id").isNull() & F.col("ts_ms").isNotNull())
               .select("mid", unix_day_ms(F.col("ts_ms")).alias("day"), "seq", "page_id"))
    # All entries of a pair in a micro-batch meet in one partition, so at most one of them reaches the kept flags.
    return entries.repartition("mid", "day").mapInArrow(smallest_entries, FIRST_OUT).dropDuplicates(["mid", "day"])
