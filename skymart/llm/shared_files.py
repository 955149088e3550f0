"""The shared folder as Python tasks see it."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the folder's path there.

    A path without a scheme is a mounted folder.  A scheme that pyarrow does
    not know raises an error, so that nothing is written to a machine's own disk.
    """
    if not re.match(r"[A-Za-z][\w+.-]*:", folder):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
