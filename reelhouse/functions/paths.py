"""Column expressions over file paths.

All of them are plain Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """Text after the last '/' (the whole path when it has none)."""
    return F.substring_index(_col(path), "/", -1)


def folder(path) -> Column:
    """Path up to and including its last '/'; repeated slashes are kept."""
    p = _col(path)
    return p.substr(F.lit(1), F.length(p) - F.length(file_name(p)))


def extension(path) -> Column:
    """Text after the last '.' of the file name, or '' when it has no '.'."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def stem(path) -> Column:
    """File name before its last '.', or the whole name when it has no '.'."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0,
                  name.substr(F.lit(1), F.length(name) - F.length(F.substring_index(name, ".", -1)) - 1)
                  ).otherwise(name)


def with_path_parts(df, path_col: str = "path"):
    """Add folder, file_name, stem and ext columns derived from ``path_col``."""
    return (df.withColumn("file_name", file_name(path_col))
              .withColumn("folder", folder(path_col))
              .withColumn("stem", stem(path_col))
              .withColumn("ext", extension(path_col)))


def collapse_slashes(path) -> Column:
    """Runs of '/' collapsed to one."""
    return F.regexp_replace(_col(path), "/{2,}", "/")


def normalized_root(root) -> Column:
    """A library root with runs of '/' collapsed and any trailing '/' removed."""
    return F.regexp_replace(collapse_slashes(root), "/$", "")


def marker_stems(name) -> Column:
    """Stems a hidden file name marks as processed.

    A marker '.<stem>.<anything>' hides every file of its folder whose stem
    is a prefix of the marker that ends just before one of its dots:
    '.a.b.mkv' gives ['a', 'a.b']. Non-hidden names give an empty array.
    The scan is linear in the name length.
    """
    n = _col(name)
    positions = F.filter(F.sequence(F.lit(2), F.greatest(F.length(n), F.lit(2))),
                         lambda i: n.substr(i, F.lit(1)) == F.lit("."))
    stems = F.transform(positions, lambda i: n.substr(F.lit(2), i - 2))
    return F.when(n.startswith("."), stems).otherwise(F.array().cast("array<string>"))


def ancestor_folders(folder_col) -> Column:
    """Every prefix of a folder that ends at a '/', shortest first, down to '/'.

    '/a//b/' gives ['/', '/a/', '/a//', '/a//b/']: an empty component between
    two slashes is a level of its own.
    """
    f = _col(folder_col)
    positions = F.filter(F.sequence(F.lit(1), F.greatest(F.length(f), F.lit(1))),
                         lambda i: f.substr(i, F.lit(1)) == F.lit("/"))
    return F.when(F.length(f) > 0, F.transform(positions, lambda i: f.substr(F.lit(1), i))) \
        .otherwise(F.array().cast("array<string>"))
