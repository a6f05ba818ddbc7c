"""Versioned outputs published by pointer files, so readers never see a half-written result.

A job writes a complete new version folder under a root, then publishes it by
creating a new pointer file ``CURRENT-<nanoseconds>-<id>`` whose content is the
version path (written under a hidden name, then renamed).  Readers take the
newest pointer.  Nothing is ever deleted or overwritten: a failed run leaves
the previous version in force, and old versions stay for the retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_PREFIX = "CURRENT-"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the file ``path`` in one step: written under a hidden name, then renamed.  Fails if it exists."""
    fs, jvm = _fs(spark, path)
    folder, _, name = path.rpartition("/")
    hidden = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}-{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(hidden, jvm.org.apache.hadoop.fs.Path(path)):
        raise RuntimeError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of the small file ``path``, or None if it does not exist."""
    fs, jvm = _fs(spark, path)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(path))
    data = bytearray()
    buf = jvm.java.nio.ByteBuffer.allocate(65536)
    reader = jvm.java.nio.channels.Channels.newChannel(stream)
    while True:
        n = reader.read(buf)
        if n <= 0:
            break
        data += bytes(buf.array())[:n]
        buf.clear()
    stream.close()
    return data.decode("utf-8")


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one under ``root``."""
    write_text(spark, f"{root.rstrip('/')}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", version)


def pointers(spark: SparkSession, root: str, prefix: str = _PREFIX) -> list[str]:
    """Names of the pointer files under ``root``, oldest first; none if the folder does not exist."""
    fs, jvm = _fs(spark, root)
    path = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(path):
        return []
    return sorted(name for st in fs.listStatus(path) if (name := st.getPath().getName()).startswith(prefix))


def current(spark: SparkSession, root: str) -> str:
    """The version path named by the newest pointer under ``root``."""
    names = pointers(spark, root)
    if not names:
        raise FileNotFoundError(f"nothing published under {root}")
    return read_text(spark, f"{root.rstrip('/')}/{names[-1]}")
