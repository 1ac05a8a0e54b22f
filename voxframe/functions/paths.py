"""File name helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def file_name(path) -> Column:
    """Last path element."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"[^/]*$", 0)


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as a full URI on the file system where Spark itself would look for it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def glob_regex(glob: str) -> str:
    """Anchored Java regex for a shell glob on a file name (``*``, ``?``, ``[...]``)."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"
