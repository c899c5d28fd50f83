"""Opening files from within tasks, where Spark has no reader or writer for a format."""

from __future__ import annotations

import re

from pyarrow import fs

HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path (a shared mount, HDFS, S3 or Google Cloud Storage) and the
    path within it. Names of schemes are understood as Hadoop writes them."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return fs.FileSystem.from_uri(HADOOP_SCHEMES.get(scheme, scheme) + ":" + rest)
