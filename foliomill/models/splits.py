"""Deterministic train/test/unlabelled split shared by all supervised models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_split(label: Column, key: Column) -> Column:
    """Return ``unlabelled`` for null labels, ``test`` if ``key`` ends in 0 or 5, else ``train``."""
    is_test = key.endswith("0") | key.endswith("5")
    return F.when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
