"""Small files on any file system that Spark can reach (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path on it."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), located


def exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located) and files.getFileStatus(located).isDirectory()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what ``folder`` holds; none when it is absent."""
    files, located = _located(spark, folder)
    if not files.exists(located):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(located))


def read_text(spark: SparkSession, path: str) -> str:
    files, located = _located(spark, path)
    stream = files.open(located)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The text up to the first line end; empty for an empty file."""
    files, located = _located(spark, path)
    java = spark._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(files.open(located), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; an error when it exists."""
    files, located = _located(spark, path)
    stream = files.create(located, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Make a new file appear with all its text at once; False when ``path`` is taken.

    The text goes to another name first and is renamed without overwriting, so
    a writer that dies halfway leaves nothing under ``path``.
    """
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    create_text(spark, draft, text)
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(draft), hadoop.Path(path)
    context = hadoop.FileContext.getFileContext(source.toUri(), spark._jsparkSession.sessionState().newHadoopConf())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(source, target, no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        context.delete(source, False)
        return False
    return True
