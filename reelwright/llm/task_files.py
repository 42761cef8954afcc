"""Direct file access from Spark tasks, on any filesystem that PyArrow supports (local, HDFS, S3, GCS)."""

import posixpath

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and the path within it."""
    if path.startswith("file:") or ":/" not in path:
        return fs.LocalFileSystem(), posixpath.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
