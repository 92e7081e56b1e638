"""Extend the suffix array's repeat groups into full maximal repeats of any length.

A suffix array shard sees only a few hundred bytes around each anchor, so it reports a long passage
as fragments. Overlapping fragments with the same relative occurrence offsets are merged without
reading any text. A merged span can still be incomplete where other documents quote part of it, so
it is then extended over the bytes that all its occurrences share. Those bytes are the common prefix
of the lexicographic min and max continuation, which takes two aggregates regardless of the number
of occurrences.
"""

from functools import partial, reduce
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm.suffix_dedup import repeat_groups
from clickmill.operators.lookup import Lookup, attach
from clickmill.sources.scratch import materialize_and_clean_up, materialize

# Bytes compared on each side in the first pass, and the multiplier for each subsequent pass.
_INITIAL_MARGIN_BYTES = 16
_MARGIN_GROWTH_FACTOR = 32


def whole_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return one row per repeat occurrence: `doc_id`, `group_id`, `start` and `length` in bytes.

    A group lists all occurrences of one substring of at least `min_bytes` UTF-8 bytes and cannot be
    extended in either direction. Each group from `repeat_groups` extends to one such group, so
    together they cover exactly the bytes that `remove_repeated_spans` removes.

    Occurrences may overlap but never cross document boundaries. IDs do not affect matching and may
    be null or duplicated; duplicate rows count as repeats of their entire text. Null and empty
    texts have no repeats, and long texts are not truncated. Other columns are ignored. Empty input
    yields an empty result.
    """
    texts = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    return materialize_and_clean_up(
        docs.sparkSession,
        "whole-repeats",
        partial(_find_full_repeats, texts, min_bytes),
    )


def _find_full_repeats(texts: DataFrame, min_bytes: int) -> DataFrame:
    fragments = materialize(repeat_groups(texts, min_bytes), "pieces")
    min_starts = fragments.groupBy("group_id").agg(F.min("start").alias("origin"))
    fragments = attach(fragments, Lookup.computed(min_starts, ["group_id"]))
    fragments = materialize(
        fragments.withColumn("offset", F.expr("start - origin")), "placed-pieces"
    )
    spans = _extend_spans(
        _merge_adjacent_groups(fragments),
        fragments.select("group_id", "text_key", "offset"),
        texts,
    )
    repeats = spans.groupBy("layout", "low", "high").agg(
        F.min("group_id").alias("group_id")
    )
    matches = attach(fragments, Lookup.computed(repeats, ["group_id"])).dropna(
        subset="low"
    )
    return matches.selectExpr(
        "doc_id", "group_id", "offset + low AS start", "high - low AS length"
    )


def _merge_adjacent_groups(fragments: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping groups with the same `layout`, a hash of texts and offsets.

    Each merged span runs from `low` to `high`, relative to each offset of its `group_id`.
    """
    hashes = [
        F.xxhash64(F.lit(seed), "text_key", "offset").cast("decimal(28)")
        for seed in (0, 1)
    ]
    groups = fragments.groupBy("group_id").agg(
        F.concat_ws(" ", *map(F.sum, hashes)).alias("layout"),
        F.min("start").alias("low"),
        F.min(F.expr("start + length")).alias("high"),
    )
    # Groups with the same layout all occur in the same text, which bounds the partition size.
    window = Window.partitionBy("layout").orderBy("low", "high")
    prev_max_high = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        groups.withColumn("follows_gap", F.col("low") > prev_max_high)
        .withColumn("run", F.count_if("follows_gap").over(window))
        .groupBy("layout", "run")
        .agg(F.min("group_id"), F.min("low"), F.max("high"))
        .drop("run")
        .toDF("layout", "group_id", "low", "high")
    )


def _extend_spans(
    spans: DataFrame, occurrences: DataFrame, texts: DataFrame
) -> DataFrame:
    """Extend `low` and `high` outwards for as long as all occurrences of a span match."""
    body = F.col("text").cast("binary").alias("body")
    bodies = materialize(
        texts.select("text_key", body).dropDuplicates(["text_key"]), "bodies"
    )
    spans = materialize(spans, "spans")
    margin_bytes = _INITIAL_MARGIN_BYTES
    completed_dfs = [spans.limit(0)]
    while not spans.isEmpty():
        candidates = attach(
            occurrences, Lookup.stored(spans.drop("layout"), ["group_id"])
        )
        extensions = _common_margins(
            candidates.dropna(subset="low").distinct(), bodies, margin_bytes
        )
        extended = spans.join(extensions, "group_id").withColumns(
            {"low": F.expr("low - before"), "high": F.expr("high + after")}
        )
        extended = materialize(extended, "spans")
        may_extend = F.greatest("before", "after") == margin_bytes
        completed_dfs.append(extended.where(~may_extend).select(spans.columns))
        spans = extended.where(may_extend).select(spans.columns)
        margin_bytes = margin_bytes * _MARGIN_GROWTH_FACTOR
    return reduce(DataFrame.union, completed_dfs)


def _common_margins(
    occurrences: DataFrame, bodies: DataFrame, margin_bytes: int
) -> DataFrame:
    """Count the bytes `before` and `after` each group that all its occurrences share.

    At most `margin_bytes` bytes are compared on each side.
    """

    def slice_as_latin1(start: Column, end: Column) -> Column:
        start = F.greatest(start, F.lit(0))
        end = F.least(end, F.length("body"))
        return F.decode(F.substring("body", start + 1, end - start), "ISO-8859-1")

    def extract_margins(occurrence: Column) -> Column:
        start = occurrence["offset"] + occurrence["low"]
        end = occurrence["offset"] + occurrence["high"]
        return F.struct(
            occurrence["group_id"].alias("group_id"),
            F.reverse(slice_as_latin1(start - margin_bytes, start)).alias("before"),
            slice_as_latin1(end, end + margin_bytes).alias("after"),
        )

    @F.pandas_udf("long")
    def lcp_length(min_values: pd.Series, max_values: pd.Series) -> pd.Series:
        return pd.Series(
            [len(commonprefix(pair)) for pair in zip(min_values, max_values)]
        )

    occurrence = F.struct("group_id", "offset", "low", "high")
    by_text = occurrences.groupBy("text_key").agg(
        F.collect_list(occurrence).alias("sites")
    )
    margins = bodies.join(by_text, "text_key").select(
        F.inline(F.transform("sites", extract_margins))
    )
    lengths = [
        lcp_length(F.min(side), F.max(side)).alias(side) for side in ("before", "after")
    ]
    return margins.groupBy("group_id").agg(*lengths)
