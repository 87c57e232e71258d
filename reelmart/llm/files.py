"""Direct file I/O from Python tasks, on shared storage accessible to all executors."""

import re

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI (`file:`, `hdfs:`, `s3a:`, `gs:`) to a PyArrow filesystem and path."""
    if not re.match(r"(?!file:)\w+:/", location):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
