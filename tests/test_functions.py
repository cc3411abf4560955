"""Tests for column expressions, using edge cases and Python reference implementations."""

import csv
import random
import statistics
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import array, col, length, lit, transform

from reelmill.functions import (
    aggregates,
    csv_text,
    json_text,
    lists,
    numbers,
    text,
    times,
)
from reelmill.operators.sizes import create_local_dataframe
from reelmill.schemas import INT, RATE
from tests.comparing import session_settings, collect_values


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that asserts an expression's output per input, with ANSI mode on and off."""

    def assert_expression(expression, cases, input_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in cases], f"x {input_type}"
        )
        results = collect_values(df.select(expression(col("x")).alias("y")), "y")
        assert dict(zip(cases, results)) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_text_functions_handle_unicode_whitespace(check):
    check(text.strip_space, {"　 a b \n": "a b", " ": "", "a\nb": "a\nb", None: None})
    check(text.word_count, {"a b": 2, " a  b\tc ": 3, "  ": 0, "📈": 1, "a​b": 1})


def test_title_case_capitalizes_after_any_non_letter(check):
    values = [
        "sci-fi",
        "3d ART",
        "kid's tv",
        "études",
        "TECH ",
        " a  b",
        "",
        "a_b1c",
        "ßa",
        "𝒳 📈x",
    ]
    check(text.title_case, {value: value.title() for value in values} | {None: None})


def test_parse_counter_defaults_to_zero(check):
    valid = {
        "12": 12,
        " 12 ": 12,
        "+5": 5,
        "-5": -5,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [None, "", "1.5", "13.0", "1,204", "1_000", "1e3", "x", "1 2", str(2**63)]
    check(numbers.parse_counter, valid | dict.fromkeys(invalid, 0))
    check(
        lambda x: numbers.parse_counter(x, INT),
        {str(2**31 - 1): 2**31 - 1, str(2**31): 0},
    )


def test_parse_number_returns_value_or_null(check):
    integers = {"13.0": 13, " +13.00 ": 13, "-0": 0}
    invalid = ["13.5", "13.", "1,204", "4%", "n/a", "1e3", "", str(2**31), None]
    check(lambda x: numbers.parse_number(x, INT), integers | dict.fromkeys(invalid))
    rates = {
        "4.12345": "4.1235",
        "-4.12345": "-4.1235",
        "4.1234" + "4" * 50: "4.1234",
        " 7 ": "7",
    }
    expected = {raw: Decimal(rate) for raw, rate in rates.items()}
    invalid = ["999999.99995", ".5", "4.1%", "9" * 50]
    check(lambda x: numbers.parse_number(x, RATE), expected | dict.fromkeys(invalid))


def test_percentages_round_half_away_from_zero(spark):
    rng = random.Random(0)
    pairs = [
        (1, 128),
        (-1, 128),
        (1, -128),
        (3, 2_000_000),
        (2**63 - 1, 1),
        (1, 2**63 - 1),
    ]
    pairs += [
        (rng.randrange(-(10**k), 10**k), rng.randrange(1, 10**k)) for k in range(1, 19)
    ]
    df = create_local_dataframe(spark, [*pairs, (1, 0)], "part bigint, whole bigint")
    result_df = df.select(
        numbers.rounded_percent(col("part"), col("whole"), 4).alias("pct")
    )
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        context.quantize(context.divide(100 * a, b), Decimal("0.0001"))
        for a, b in pairs
    ]
    assert collect_values(result_df, "pct") == [*expected, None]


def test_parse_iso_time_converts_to_utc(check):
    valid = {
        "2024-01-01T01:00:00+05:30": datetime(2023, 12, 31, 19, 30),
        "2024-01-01T01:00:00-00:30": datetime(2024, 1, 1, 1, 30),
        "2024-01-01T23:00-0800": datetime(2024, 1, 2, 7),
        "2024-01-01T01:00:00+23": datetime(2023, 12, 31, 2),
        "2024-01-01 01:00:00,5Z": datetime(2024, 1, 1, 1, 0, 0, 500_000),
        "2024-01-01T01:00:00.123456789Z": datetime(2024, 1, 1, 1, 0, 0, 123_456),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T07": datetime(2024, 1, 1, 7),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        *(
            None,
            "",
            "2023",
            "2023-02-29",
            "2024-1-1",
            "0000-01-01",
            "last week",
            " 2024-01-01",
        ),
        *("2024-01-01T24:00:00", "2024-01-01T10:00:60Z", "2024-01-01T", "2024-01-01\n"),
        *("2024-01-01T10:00:00+24:00", "2024-01-01T10:00:00 UTC"),
    ]
    check(times.parse_iso_time, valid | dict.fromkeys(invalid))


def test_parse_plain_time_accepts_datetime_and_date_formats(check):
    valid = {
        "2024-07-05 14:00:01": datetime(2024, 7, 5, 14, 0, 1),
        "2024-07-05": datetime(2024, 7, 5),
    }
    invalid = [
        "0000-00-00 00:00:00",
        "2024-07-05T14:00:00",
        "07/05/2024",
        "2024-02-30",
        "2024",
    ]
    check(times.parse_plain_time, valid | dict.fromkeys(invalid))


def test_parse_duration_converts_time_only_durations_to_seconds(check):
    invalid = [
        None,
        "",
        "PT",
        "P1DT2H",
        "PT1.5S",
        "pt5m",
        "PT5S1M",
        "PT1M\n",
        "PT999999999H",
    ]
    valid = {"PT1H2M3S": 3723, "PT90M": 5400, "PT1H5S": 3605}
    check(times.parse_duration, valid | dict.fromkeys(invalid, 0))


def test_date_parts_ignore_session_time_zone(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check(times.hour_start, {dst_gap_time: datetime(2024, 3, 10, 2)}, "timestamp_ntz")
    check(times.week_start, {dst_gap_time: date(2024, 3, 4)}, "timestamp_ntz")
    check(times.weekday_name, {dst_gap_time: "Sunday", None: None}, "timestamp_ntz")
    check(times.weekday_number, {"Monday": 1, "Sunday": 7, "monday": 8, None: 8})


def test_is_json_object_requires_single_complete_object(check):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\r\n',
        '{"a": 1, "a": 2}',
        '{"_seal": "text"}',
    ]
    # Synthetic, intentionally invalid records.
    invalid = [
        *(
            None,
            "",
            "null",
            "7",
            '"a"',
            "[{}]",
            "text",
            '{"a": 1',
            '{"a": "b',
            '{"a": 1} x',
        ),
        *(
            "{}{}",
            "{},{}",
            "{}]",
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": [1,]}',
            '{},{"_seal": 0}]',
        ),
    ]
    check(
        json_text.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_get_json_string_field_extracts_only_strings(check):
    invalid = [
        '{"id": 7}',
        '{"id": null}',
        '{"id": {"a": "b"}}',
        '{"ID": "a"}',
        '[{"id": "a"}]',
    ]
    invalid += ['{"id": "a"} x', '{"id": "a\nb"}', '{"a": "b" "id": "c"}']
    string_cases = {
        '{"id": "a\\"\\u00e9"}': 'a"é',
        '{"id": "7"}': "7",
        '{"id": ""}': "",
    }
    layout_cases = dict.fromkeys(
        ['{"k":"v","id":"a"}', '{"id": "a", "k": 1}', ' {"id" : "a"}'], "a"
    )
    cases = string_cases | layout_cases | dict.fromkeys(invalid)
    check(lambda x: json_text.get_json_string_field(x, "id"), cases)


def test_csv_parsing_matches_python_csv_module(check):
    rng = random.Random(0)
    records = {
        "".join(rng.choices('a ,,""\\$', k=rng.randrange(1, 9))) for _ in range(600)
    }

    def ends_inside_quotes(record):
        return len(list(csv.reader([record + "\n", "next\n"]))) == 1

    is_unclosed = {record: ends_inside_quotes(record) for record in records}
    check(
        lambda x: csv_text.has_unclosed_quote(x, csv_text.split_csv_fields(x)),
        is_unclosed,
    )
    valid = [record for record in records if not is_unclosed[record]]
    expected = {
        record: [f or None for f in next(csv.reader([record]))] for record in valid
    }
    check(
        lambda x: transform(csv_text.split_csv_fields(x), csv_text.field_value),
        expected,
    )


def test_long_csv_field_with_escaped_quotes_is_fully_parsed(check):
    record = '"' + 'a""' * 100_000 + '"'
    check(
        lambda x: length(csv_text.field_value(csv_text.split_csv_fields(x)[0])),
        {record: 200_000},
    )


def test_cumulative_counts_include_upper_bound(check):
    def count_up_to(limit):
        return lists.cumulative_counts(
            lit([5, 2, 5, 9]), array(limit, limit, limit + 4)
        )

    check(
        count_up_to, {1: [0, 0, 3], 4: [1, 1, 3], 5: [3, 3, 4], 9: [4, 4, 4]}, "bigint"
    )


def test_tags_are_trimmed_lowercased_and_deduplicated(check):
    cases = {
        " A , a,,É, ,No_Tags,b c ": ["a", "é", "b c"],
        "": [],
        "\ta": ["\ta"],
        None: None,
    }
    check(lists.distinct_tags, cases)


@pytest.mark.parametrize(
    "values",
    [[5, 5, 5], [10**10, 10**10 + 1, 10**10 + 3], [2**63 - 1, 2**62, 2**63 - 2, 7]],
)
def test_stddev_is_exact_and_does_not_overflow(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "x bigint")
    result_df = df.agg(
        *(aggregates.exact_stddev(col("x"), sample=s) for s in (True, False))
    )
    expected = statistics.stdev(values), statistics.pstdev(values)
    assert tuple(result_df.first()) == pytest.approx(expected, rel=1e-14)


def test_stddev_is_bitwise_identical_across_offsets(spark):
    offsets = (0, 2**21 - 3, 2**42 - 9, 10**15 + 7, 2**63 - 20, -(2**63))
    values = [
        (offset, offset + views) for offset in offsets for views in (1, 2, 4, 8, 19)
    ]
    df = create_local_dataframe(spark, values, "offset bigint, x bigint")
    result_df = df.groupBy("offset").agg(
        aggregates.exact_stddev(col("x"), sample=False)
    )
    assert {stddev for _, stddev in result_df.collect()} == {(1074 / 25) ** 0.5}


def test_correlation_skips_nulls_and_is_null_for_constant_column(spark):
    def compute_correlation(pairs):
        df = create_local_dataframe(spark, pairs, "x double, y double")
        return df.agg(aggregates.pearson_corr(col("x"), col("y"))).first()[0]

    assert compute_correlation(
        [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (9.0, None)]
    ) == pytest.approx(-1)
    assert (
        compute_correlation([(0.1, float(i)) for i in range(100)] + [(7.0, None)])
        is None
    )
    assert compute_correlation([(1.0, 1.0)]) is None
