"""Small commit records (markers) kept beside a table, through the Hadoop file system of the session.

A marker is an empty-or-tiny file created once; a job writes it only after the data it vouches for is
committed, so a rerun after a stop can tell finished work from unfinished work.  Works for any Hadoop
URI when the session has a JVM gateway, and for local paths otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:  # sessions without a JVM gateway fall back to the local file system
        return None, None
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as Python's file functions take it, or None when it lies in another file system."""
    fs, p = _fs(spark, path)
    if fs is None:
        return path if "://" not in path else None
    return p.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Create ``<folder>/<name>`` holding ``text``, replacing an earlier one of the same name."""
    path = f"{folder.rstrip('/')}/{name}"
    fs, p = _fs(spark, path)
    if fs is None:
        os.makedirs(folder, exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        return
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def publish_marker(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a new marker so that readers see all of it or none: written under a hidden name, then renamed."""
    write_marker(spark, folder, f".{name}.part", text)
    hidden, final = f"{folder.rstrip('/')}/.{name}.part", f"{folder.rstrip('/')}/{name}"
    fs, p = _fs(spark, hidden)
    if fs is None:
        os.replace(hidden, final)
    elif not fs.rename(p, _fs(spark, final)[1]):
        raise OSError(f"could not publish {final}")


def read_marker(spark: SparkSession, folder: str, name: str) -> str | None:
    """Text of a marker, or None when it does not exist."""
    path = f"{folder.rstrip('/')}/{name}"
    fs, p = _fs(spark, path)
    if fs is None:
        if not os.path.exists(path):
            return None
        with open(path, encoding="utf-8") as f:
            return f.read()
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the markers in ``folder`` (empty when the folder does not exist)."""
    fs, p = _fs(spark, folder)
    if fs is None:
        return sorted(os.listdir(folder)) if os.path.isdir(folder) else []
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return os.path.exists(path) if fs is None else bool(fs.exists(p))


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``, hidden and ``_``-prefixed ones left out."""
    fs, p = _fs(spark, folder)
    if fs is None:
        names = os.listdir(folder)
    else:
        names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if not n.startswith((".", "_")))
