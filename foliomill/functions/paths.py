"""Relative path parsing. Newspaper pages are stored at ``<title>/<year>/<issue>/<page>.xml``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomill.functions.numbers import parse_year
from foliomill.functions.text import second_field

ISSUE_DEPTH = 3


def folder_of(path: Column) -> Column:
    """Return everything before the last ``/``, or ``''`` if there is no separator."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def base_name(path: Column) -> Column:
    """Return everything after the last ``/``."""
    return F.substring_index(path, "/", -1)


def path_depth(path: Column) -> Column:
    """Count the directory levels in ``path``."""
    return F.regexp_count(path, F.lit("/"))


def title_folder(path: Column) -> Column:
    """Return the first path segment, which identifies the newspaper."""
    return F.substring_index(path, "/", 1)


def year_folder(path: Column) -> Column:
    """Return the raw second path segment, such as ``1850`` or ``undated``."""
    return second_field(path, "/")


def publication_year(path: Column) -> Column:
    """Parse the second path segment as a four-digit year, or return null."""
    return parse_year(year_folder(path))


def is_manifest(path: Column) -> Column:
    """Return whether ``path`` is the METS manifest of an issue."""
    return path.contains("_mets.xml")


def is_hidden(path: Column) -> Column:
    """Return whether any path segment starts with ``_`` or ``.``."""
    return path.rlike(r"(?:\A|/)[_.]")


def is_xml_at_depth(path: Column, depth: int | None = ISSUE_DEPTH) -> Column:
    """Return whether ``path`` is a non-hidden ``.xml`` file at ``depth`` (any depth if None)."""
    is_visible_xml = path.endswith(".xml") & ~is_hidden(base_name(path))
    return (
        is_visible_xml
        if depth is None
        else is_visible_xml & (path_depth(path) == depth)
    )
