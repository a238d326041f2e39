"""Small file-system operations on the driver, through Hadoop's FileSystem.

Paths may use any scheme the cluster's Hadoop configuration knows
(``hdfs://``, ``s3a://``, ``file:/``); the file system is resolved from
the path itself, not from the default file system. These are metadata
calls and tiny marker files only; data always moves through Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def entries_like(folder: str, name: str) -> str:
    """A path pattern for the files and folders directly in ``folder`` whose name matches the glob ``name``.

    The braces make it a pattern even if ``name`` is a plain name: file streams take
    a plain path only if it is a folder."""
    return f"{folder.rstrip('/')}/{{{name}}}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def data_bytes(spark: SparkSession, path: str) -> int:
    """Bytes held by data files under ``path`` (names starting with ``_`` or ``.`` do not count)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return 0
    total = 0
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not (name.startswith("_") or name.startswith(".")):
            total += status.getLen()
    return total


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    """Write ``text`` as the whole content of the file at ``path``."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of the file at ``path``, or None when there is none."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly in ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``, creating the parent of ``dst`` when needed."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def move_into(spark: SparkSession, folder: str, files: dict[str, str]) -> None:
    """Move many files into ``folder``; ``files`` gives the name that each path gets there."""
    ensure_folder(spark, folder)
    fs, _ = _fs_and_path(spark, folder)
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for path, name in files.items():
        if not fs.rename(as_path(path), as_path(f"{folder.rstrip('/')}/{name}")):
            raise OSError(f"could not move {path} to {folder}")


def remove_files_with_prefix(spark: SparkSession, folder: str, prefix: str) -> int:
    """Delete the plain files directly in ``folder`` whose names start with ``prefix``.

    Used only for names the caller itself gives to its outputs (a batch's own
    part files); folders and other files are never touched.
    """
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return 0
    removed = 0
    for status in fs.listStatus(p):
        if status.isFile() and status.getPath().getName().startswith(prefix):
            fs.delete(status.getPath(), False)
            removed += 1
    return removed


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the plain files directly in ``folder``."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()]


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` (and its parents) when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme and authority filled in."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def all_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files below ``folder``, relative to it, hidden ones included."""
    fs, path = _fs_and_path(spark, folder)
    base = fs.getFileStatus(path).getPath().toString()
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        found.append(files.next().getPath().toString()[len(base):])
    return found


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made."""
    fs, path = _fs_and_path(spark, folder)
    fs.delete(path, True)


def require_outside(spark: SparkSession, watched: str, **paths: str | None) -> None:
    """Raise an error if one of the named paths lies inside the folder ``watched``."""
    folder = qualified(spark, watched).rstrip("/") + "/"
    for name, path in paths.items():
        if path and f"{qualified(spark, path).rstrip('/')}/".startswith(folder):
            raise ValueError(f"{name} must not lie inside the watched folder: {path}")
