"""Catalog data steps: tag lists, tag pickers and tag filters over registered tables and saved queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfold.functions.columns import parse_tags
from callfold.operators.aggregates import tag_vocabulary
from callfold.operators.filters import filter_any_tag
from callfold.operators.shaping import number_in_order


def parsed_tags(entries: DataFrame, tags_col: str = "tags_csv", keep: Sequence[str] = ("id",)) -> DataFrame:
    """Raw comma-separated tag text as a tag list: pieces trimmed, empty ones dropped, order and repeats kept."""
    return entries.select(*keep, parse_tags(tags_col).alias("tags"))


def tag_filter(entries: DataFrame, selected: Sequence[str], tags_col: str = "tags_csv") -> DataFrame:
    """Entries carrying at least one selected tag (exact, case-sensitive); an empty selection keeps all."""
    tagged = parsed_tags(entries, tags_col, keep=("id", "short_name"))
    return filter_any_tag(tagged, "tags", list(selected))


def sorted_tag_vocabulary(entries: DataFrame, tags_col: str = "tags_csv") -> DataFrame:
    """Distinct tags across all entries with their rank in code-point order (``pos`` from 1)."""
    tags = parsed_tags(entries, tags_col, keep=())
    vocabulary = tag_vocabulary(tags, "tags", "tag")
    return number_in_order(vocabulary, "tag", "pos").select("pos", "tag")
