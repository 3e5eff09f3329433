"""Numbered manifests that switch a stored set of tables at once.

Data is written to new folders first.  Then one small JSON file, the next in
number, says which folders hold the tables.  Readers follow the highest number, so
they see either all of a finished write or none of it, and a run that stops midway
leaves the tables as they were.  No manifest is ever changed, and of two writers
that pick the same number the second fails.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

_FOLDER = "_manifests"


def _at(spark: SparkSession, path: str):
    """The Hadoop path and its filesystem, so that every location Spark can write works."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    path, fs = _at(spark, f"{folder}/{_FOLDER}")
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def latest(spark: SparkSession, folder: str) -> dict | None:
    """The newest manifest of a stored set, or None where nothing was committed yet."""
    names = [n for n in _names(spark, folder) if n.endswith(".json")]
    if not names:
        return None
    path, fs = _at(spark, f"{folder}/{_FOLDER}/{names[-1]}")
    stream = fs.open(path)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return {**json.loads(text), "number": int(names[-1][:-5])}


def new_folder(folder: str) -> str:
    """A fresh place below ``folder`` for the data of one write."""
    return f"{folder.rstrip('/')}/data-{uuid.uuid4().hex}"


def commit(spark: SparkSession, folder: str, content: dict, after: int = 0) -> None:
    """Make ``content`` the newest manifest; ``after`` is the number of the one it builds on, 0 for none.

    Raises ``FileExistsError`` when another writer committed in the meantime.
    """
    final, fs = _at(spark, f"{folder}/{_FOLDER}/{after + 1:08d}.json")
    part, _ = _at(spark, f"{folder}/{_FOLDER}/.{uuid.uuid4().hex}")
    stream = fs.create(part, False)
    try:
        stream.write(bytearray(json.dumps(content).encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(final) or not fs.rename(part, final):
        raise FileExistsError(f"{final} was committed by another run")
