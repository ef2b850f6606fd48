"""File versions: which upload of each object is in force.

A file version is one ``(source_file, uploaded_at)``. A re-upload under the same
key replaces the earlier version, so most jobs only read the latest version of
each file. The latest version per file is a small aggregate (one row per file,
partially aggregated on every mapper) that is joined back with a semi join;
adaptive execution broadcasts it when its measured size is small and otherwise
keeps a shuffle join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.datasets import Dataset


def latest_versions(df: DataFrame, file_col: str = "source_file", version_col: str = "uploaded_at") -> DataFrame:
    """One row per file: its greatest version."""
    return df.groupBy(file_col).agg(F.max(version_col).alias(version_col))


def current_versions(df: DataFrame, file_col: str = "source_file", version_col: str = "uploaded_at") -> DataFrame:
    """Rows that belong to the latest version of their file."""
    return df.join(latest_versions(df, file_col, version_col), [file_col, version_col], "left_semi")


def with_suffix(df: DataFrame, suffix: str, file_col: str = "source_file") -> DataFrame:
    """Rows whose key ends in the suffix, compared case-sensitively."""
    return df.filter(F.col(file_col).endswith(suffix))


def processed(df: DataFrame, dataset: Dataset) -> DataFrame:
    """The records a validator processes: current versions of files with the dataset's suffix."""
    return current_versions(with_suffix(df, dataset.suffix))
