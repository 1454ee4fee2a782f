"""File system calls through Spark's Hadoop client, so they work on any cluster store."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


_HANDLES: dict[int, tuple] = {}
_FILESYSTEMS: dict[tuple[int, str], object] = {}
_STORE = re.compile(r"^[A-Za-z][\w+.-]*://[^/]*|^[A-Za-z][\w+.-]*:")


def _fs(spark: SparkSession, path: str):
    # Resolving JVM classes and file systems through the gateway is slow, so
    # one handle per context and one file system per store are kept.
    sc = spark.sparkContext
    handle = _HANDLES.get(id(sc))
    if handle is None:
        handle = (sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration())
        _HANDLES[id(sc)] = handle
    path_class, conf = handle
    jpath = path_class(path)
    match = _STORE.match(path)
    key = (id(sc), match.group(0) if match else "")
    fs = _FILESYSTEMS.get(key)
    if fs is None:
        fs = jpath.getFileSystem(conf)
        _FILESYSTEMS[key] = fs
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    if not text:
        fs.createNewFile(p)
        return
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (with scheme), as file listings report it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Paths of the data files below ``path`` (names starting with '_' or '.' are skipped)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    root = str(fs.makeQualified(p).toString()).rstrip("/")
    found = []
    it = fs.listFiles(p, recursive)
    while it.hasNext():
        full = str(it.next().getPath().toString())
        relative = full[len(root) + 1:]
        if any(part.startswith(("_", ".")) for part in relative.split("/")):
            continue
        found.append(full)
    return found


def staged_files(spark: SparkSession, folder: str, data_format: str) -> list[str]:
    """Data files below ``folder`` as paths relative to it, listed by Spark in one call.

    Spark reports files as encoded URIs; the relative part is decoded back
    to the names on storage (a partition value's own escapes stay intact).
    """
    from urllib.parse import unquote

    reader = spark.read.format(data_format)
    if data_format != "text":
        reader = reader.schema("_unused STRING")
    tail = "/" + folder.rstrip("/").rsplit("/", 1)[-1] + "/"
    out = []
    for uri in reader.load(folder).inputFiles():
        out.append(unquote(uri[uri.rindex(tail) + len(tail):]))
    return out


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none when it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str, make_parent: bool = True) -> bool:
    """Move a file into place, creating the target folder unless the caller already did."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if make_parent:
        fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def place(spark: SparkSession, src: str, dst: str) -> None:
    """Move a staged file to a name that belongs to it alone; a replay that finds it there leaves it."""
    if not exists(spark, dst) and not rename(spark, src, dst, make_parent=False):
        raise OSError(f"could not move {src} to {dst}")


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file so that a stop at any point leaves the old or the new contents for ``read_replaced``."""
    fresh = f"{path}.new"
    touch(spark, fresh, text)
    delete(spark, path)
    if not rename(spark, fresh, path, make_parent=False):
        raise OSError(f"could not move {fresh} to {path}")


def read_replaced(spark: SparkSession, path: str) -> str | None:
    """Contents of a file written by ``replace_text``, or None when there is none."""
    text = read_text(spark, path)
    if text is None:
        text = read_text(spark, f"{path}.new")
    if text == "":
        raise OSError(f"{path} is empty")
    return text


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    """Delete a path this library created in the same run."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, recursive))


# Metadata calls (renames, markers, folders) are independent and dominated by
# storage round trips, so they are issued from a few threads at once.
METADATA_THREADS = 16


def run_parallel(calls) -> list:
    """Run independent zero-argument metadata calls concurrently; returns their results in order."""
    from concurrent.futures import ThreadPoolExecutor

    calls = list(calls)
    if len(calls) <= 1:
        return [c() for c in calls]
    with ThreadPoolExecutor(max_workers=min(METADATA_THREADS, len(calls))) as pool:
        return list(pool.map(lambda c: c(), calls))
