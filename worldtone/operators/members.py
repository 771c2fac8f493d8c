"""Steps over extracted archive member lines: skip, cap, merge and arity filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_fields
from ..sources.events import RAW_FIELDS

MEMBER_KEYS = ["archive", "member"]


def skip_first_lines(lines: DataFrame, skip_lines: int = 1) -> DataFrame:
    """Drop the first ``skip_lines`` lines of every member (the feed's files start with one)."""
    return lines.filter(F.col("line_no") > skip_lines)


def member_cap(lines: DataFrame, n: int = 5) -> DataFrame:
    """Lines of the first ``n`` non-empty members in (archive, member) code-point order."""
    members = lines.select(*MEMBER_KEYS).distinct().orderBy(*MEMBER_KEYS).limit(n)
    return lines.join(F.broadcast(members), MEMBER_KEYS, "left_semi")


def merge_files(lines: DataFrame) -> DataFrame:
    """Union of all member lines; equal lines and equal member names in other archives stay."""
    return lines.select("archive", "member", "line_no", "line")


def min_arity_filter(lines: DataFrame, min_fields: int = RAW_FIELDS) -> DataFrame:
    """Lines with at least ``min_fields`` tab-separated fields, empties counted."""
    return (lines.select(*MEMBER_KEYS, "line_no", F.size(split_fields("line")).alias("n_fields"))
            .filter(F.col("n_fields") >= min_fields))
