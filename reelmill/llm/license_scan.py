"""Licence detection with ordered signature rules, using only built-in Spark functions.

A single scan tokenizes each text and looks up the rule keywords it contains. Only rules with a
matching keyword are evaluated, so most texts need no regex beyond tokenization. Later stages
operate on word intervals, so no text is shuffled.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    flatten,
    from_json,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelmill.llm.license_rules import Rule, standard_rules
from reelmill.llm.steps import keep

# Non-alphanumeric ASCII characters, assuming the text is already lowercase.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE = "struct<pattern: string, label: string, priority: int, score: double, is_base: boolean>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Detect licences in each row's full ``text``, ignoring case and ASCII punctuation.

    A match is suppressed if it overlaps a higher-priority match or is contained in one of equal
    priority; for identical spans, the earlier rule wins. So "CC BY-NC" does not also yield "CC BY".
    Unlabelled rules, such as "not licensed under", only suppress other matches. Base rule matches
    are counted and reported even when suppressed.

    Returns one row per input row with ``doc_id``, ``n_words``, a summary of base matches (count
    ``n_base``, minimum and maximum start offsets ``first_word`` and ``last_word``, and
    ``base_labels``), all ``labels``, the highest ``score``, and the unsuppressed ``detections`` as
    word intervals. Labels are sorted and comma-separated. If nothing matches, as with null or empty
    text, offsets are null, labels are empty and the score is 0. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    rules = rules or standard_rules()
    scanned = keep(_scan_rule_matches(docs, rules))
    flagged = _flag_unsuppressed_matches(
        _to_match_intervals(scanned), sorted({rule.priority for rule in rules})
    )
    is_base = col("is_base")
    is_detection = col("stands") & col("label").isNotNull()
    detection = struct("start", "end", "label", "score")
    findings = flagged.groupBy("row").agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("start"))).alias("first_word"),
        F.max(when(is_base, col("start"))).alias("last_word"),
        _labels(is_base).alias("base_labels"),
        _labels(is_base | is_detection).alias("labels"),
        F.max(when(is_detection, col("score"))).alias("score"),
        sort_array(collect_list(when(is_detection, detection))).alias("detections"),
    )
    return (
        scanned.drop("hits")
        .join(findings, "row", "left")
        .drop("row")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .withColumn("detections", coalesce("detections", array()))
    )


def _scan_rule_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule matching a text, count the words in each match and in the preceding gap."""
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index[keyword].append(rule_id)
    keyword_lookup = _nested_literal(keyword_index, "map<string, array<int>>")
    # A space before each word enforces whole-word matches and makes word count equal space count.
    rule_records = [
        {**rule._asdict(), "pattern": f" (?:{rule.pattern})(?= )"} for rule in rules
    ]
    rule_lookup = _nested_literal(rule_records, f"array<{_RULE}>")

    def count_words(spans: Column) -> Column:
        return transform(
            spans, lambda span: length(span) - length(replace(span, lit(" ")))
        )

    def match_rule(rule_id: Column) -> Column:
        pattern = rule_lookup[rule_id]["pattern"]
        sizes = count_words(regexp_extract_all("spaced", pattern, 0))
        return struct(
            rule_id.alias("number"),
            rule_lookup[rule_id].alias("rule"),
            sizes.alias("sizes"),
        )

    def with_gaps(hit: Column) -> Column:
        return hit.withField(
            "gaps", count_words(split("spaced", hit["rule"]["pattern"]))
        )

    keywords = array_intersect(
        "words", _nested_literal(list(keyword_index), "array<string>")
    )
    candidate_rule_ids = array_distinct(
        flatten(transform(keywords, lambda word: keyword_lookup[word]))
    )
    padded_text = concat(lit(" "), array_join("words", " "), lit(" "))
    hits = F.filter(transform("gated", match_rule), lambda hit: size(hit["sizes"]) > 0)
    return (
        docs.select(col("doc_id").cast("long").alias("doc_id"), _words().alias("words"))
        .withColumn("gated", candidate_rule_ids)
        .withColumn("spaced", when(size("gated") > 0, padded_text))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            transform(hits, with_gaps).alias("hits"),
        )
    )


def _words() -> Column:
    # Replace the Kelvin sign, the only non-ASCII character that lowercases to pure ASCII.
    text = coalesce(col("text").cast("string"), lit(""))
    text = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    return array_remove(split(lower(text), _SEPARATORS), "")


def _nested_literal(value: object, schema: str) -> Column:
    """Send a nested literal to the JVM in one call. Spark constant-folds it before execution."""
    return from_json(lit(json.dumps(value)), schema)


def _to_match_intervals(scanned: DataFrame) -> DataFrame:
    matches = scanned.select("row", inline("hits")).select(
        "row",
        "number",
        "rule.*",
        posexplode(arrays_zip(F.slice("gaps", 1, size("sizes")).alias("gap"), "sizes")),
    )
    cumulative_window = Window.partitionBy("row", "number").orderBy("pos")
    end = F.sum(col("col.gap") + col("col.sizes")).over(cumulative_window)
    intervals = matches.repartition("row").withColumns(
        {"end": end, "start": end - col("col.sizes")}
    )
    return intervals.drop("pattern", "pos", "col")


def _flag_unsuppressed_matches(
    matches: DataFrame, priorities: Sequence[int]
) -> DataFrame:
    """Set ``stands`` on unsuppressed matches, using two window sweeps instead of a self-join."""
    start = col("start")
    end = col("end")
    priority = col("priority")
    preceding_window = Window.partitionBy("row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_window.orderBy(start, end.desc(), "number")
    backward_window = preceding_window.orderBy(start.desc(), end, desc("number"))
    suppressed = lit(False)
    for level in priorities:
        max_prev_end = F.max(when(priority == level, end)).over(forward_window)
        next_start = F.min(when(priority == level, start)).over(backward_window)
        suppressed |= (priority == level) & (max_prev_end >= end)
        suppressed |= (priority < level) & ((max_prev_end > start) | (next_start < end))
    return matches.withColumn("stands", ~coalesce(suppressed, lit(False)))


def _labels(condition: Column) -> Column:
    return array_join(sort_array(collect_set(when(condition, col("label")))), ",")
