"""An exact similarity join on tags that avoids generating every tag pair for each video.

Two tags are linked if their video sets meet a Jaccard similarity threshold. Candidates are found
with the size and prefix filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection" (2008):

* Size filter: a tag cannot be linked to one that is far more frequent.
* Prefix filter: linked tags share enough videos that prefixes of their video sets must overlap.
  A tag's prefix skips its videos with the longest tag lists, which generate the most pairs.
  Skipped videos are checked afterwards, only for pairs that could still meet the threshold.

Tag lists duplicated across many videos are cheap: each distinct list is processed once, weighted
by its video count, and tags with identical video sets are represented by one canonical tag.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmill.functions.lists import cumulative_counts, distinct_tags
from reelmill.functions.numbers import integer_divide
from reelmill.operators.joins import join_skewed
from reelmill.session import materialize

# Lists up to this size are never skipped, as pairing them is cheaper than verifying them later.
SHORT_LIST_THRESHOLD = 12


def explode_tag_lists(fact: DataFrame) -> DataFrame:
    """Explode distinct lists into ``tag`` rows with ``list_id``, ``list_size`` and ``videos``."""
    tag_lists = materialize(
        fact.groupBy("tags")
        .agg(F.count("*").alias("videos"))
        .withColumn("tags", distinct_tags(col("tags")))
        .withColumns(
            {"list_id": monotonically_increasing_id(), "list_size": size("tags")}
        )
    )
    return tag_lists.select(
        "list_id", "list_size", "videos", explode("tags").alias("tag")
    )


def build_tag_profiles(
    occurrences: DataFrame, min_videos: int, threshold: Fraction
) -> DataFrame:
    """Build one profile row for each tag with at least ``min_videos`` videos.

    ``twin`` is the canonical tag: the smallest one with the same video set, compared by a 128-bit
    fingerprint. ``as_rarer`` and ``as_commoner`` describe the tag's prefix as the less and more
    frequent tag of a pair: it covers lists up to size ``cutoff`` and defers ``skipped`` videos.
    """
    tag_window = Window.partitionBy("tag")
    videos_in_longer_lists = col("video_count") - F.sum("videos").over(
        tag_window.orderBy("list_size")
    )

    def get_prefix(min_overlap_ratio: Fraction) -> Column:
        can_skip = ~_meets_ratio_threshold(
            col("skipped"), min_overlap_ratio, col("video_count")
        )
        return F.min(
            when(can_skip, struct(col("list_size").alias("cutoff"), "skipped"))
        )

    fingerprint_cols = ["print_0", "print_1"]
    return (
        occurrences.groupBy(
            "tag", greatest("list_size", lit(SHORT_LIST_THRESHOLD)).alias("list_size")
        )
        .agg(
            F.sum("videos").alias("videos"),
            *(
                bit_xor(xxhash64(lit(name), "list_id")).alias(name)
                for name in fingerprint_cols
            ),
        )
        .withColumn("video_count", F.sum("videos").over(tag_window))
        .filter(col("video_count") >= min_videos)
        .withColumn("skipped", videos_in_longer_lists)
        .groupBy("tag", "video_count")
        .agg(
            get_prefix(2 * threshold / (1 + threshold)).alias("as_rarer"),
            get_prefix(threshold).alias("as_commoner"),
            *(bit_xor(name).alias(name) for name in fingerprint_cols),
        )
        .withColumn(
            "twin",
            F.min("tag").over(Window.partitionBy("video_count", *fingerprint_cols)),
        )
        .drop(*fingerprint_cols)
    )


def find_similar_tag_pairs(
    occurrences: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs ``(a, b)`` of canonical tags that meet the Jaccard ``threshold``."""
    canonical_profiles = profiles.filter(col("tag") == col("twin")).drop("twin")
    profiled_occurrences = join_skewed(
        occurrences, canonical_profiles, ["tag"], spread_by=["list_id"]
    )

    def meets_threshold(overlap: Column) -> Column:
        return _meets_ratio_threshold(
            overlap, threshold, col("a_videos") + col("b_videos") - overlap
        )

    overlap = col("shared")
    max_overlap = least(overlap + col("skipped"), col("a_videos"))
    candidates = materialize(
        _count_prefix_overlap(profiled_occurrences, threshold).filter(
            meets_threshold(max_overlap)
        )
    )
    confirmed = candidates.filter(meets_threshold(overlap))
    recounted = _add_skipped_overlap(
        candidates.filter(~meets_threshold(overlap)), occurrences
    )
    return confirmed.select("a", "b").union(
        recounted.filter(meets_threshold(overlap)).select("a", "b")
    )


def _count_prefix_overlap(occurrences: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each tag ``a`` with more frequent tags ``b``, counting prefix overlap in ``shared``.

    Any remaining overlap is among the videos ``skipped`` by the tag in ``skipper``, which are in
    lists longer than ``cutoff``.
    """
    list_size = col("list_size")
    member = struct(
        "video_count",
        "tag",
        "as_rarer",
        "as_commoner",
        (list_size <= col("as_rarer.cutoff")).alias("leads"),
    )
    # Lists that differed only in rare or skipped tags are now identical, so aggregate them again.
    tag_lists = (
        occurrences.filter(list_size <= col("as_commoner.cutoff"))
        .groupBy("list_id", "videos")
        .agg(sort_array(collect_list(member)).alias("members"))
        .filter(size("members") > 1)
        .groupBy("members")
        .agg(F.sum("videos").alias("videos"))
    )
    a, b = col("a"), col("b")
    # Members are sorted by frequency, so a tag's candidate matches directly follow it.
    video_counts = col("members.video_count")
    max_video_counts = transform(
        video_counts,
        lambda count: integer_divide(
            count * threshold.denominator, threshold.numerator
        ),
    )
    tag_lists = tag_lists.withColumn(
        "partners_end", cumulative_counts(video_counts, max_video_counts)
    )
    num_candidates = col("partners_end")[col("position")] - col("position") - 1
    candidates = F.slice("members", col("position") + 2, num_candidates)
    shorter_prefix = least(
        a["as_rarer"].withField("skipper", a["tag"]),
        b["as_commoner"].withField("skipper", b["tag"]),
    )
    return (
        tag_lists.select("*", posexplode("members").alias("position", "a"))
        .filter(a["leads"])
        .select("videos", a, explode(candidates).alias("b"))
        .groupBy(
            a["tag"].alias("a"),
            b["tag"].alias("b"),
            a["video_count"].alias("a_videos"),
            b["video_count"].alias("b_videos"),
            *(
                shorter_prefix[name].alias(name)
                for name in ("skipper", "cutoff", "skipped")
            ),
        )
        .agg(F.sum("videos").alias("shared"))
    )


def _add_skipped_overlap(pairs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the pairs that also overlap in skipped videos, adding that overlap to ``shared``."""
    long_list_tags = occurrences.filter(col("list_size") > SHORT_LIST_THRESHOLD)
    other_tag = when(col("skipper") == col("a"), col("b")).otherwise(col("a"))
    probe_rows = join_skewed(
        long_list_tags.withColumnRenamed("tag", "skipper"),
        pairs.groupBy("skipper").agg(F.count("*").alias("partners")),
        ["skipper"],
        spread_by=["list_id"],
    )
    pair_lookup = pairs.withColumn("tag", other_tag)
    # Spark estimates an exploded array as one row, so the hint prevents an oversized broadcast.
    return (
        join_skewed(
            probe_rows,
            pair_lookup,
            ["skipper"],
            spread_by=["list_id"],
            matches="partners",
        )
        .filter(col("list_size") > col("cutoff"))
        .join(long_list_tags.hint("merge"), ["list_id", "tag"], "left_semi")
        .groupBy("a", "b", "a_videos", "b_videos")
        .agg((F.max("shared") + F.sum("videos")).alias("shared"))
    )


def _meets_ratio_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator
