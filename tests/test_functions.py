from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farelake.feeds import GREEN
from farelake.functions import macros, times, variants
from farelake.functions.money import exact_mean, exact_sum
from farelake.functions.text_types import narrowest_type, parse_text, infer_type_mask
from farelake.plans.build import filter_trips_by_month


@pytest.fixture
def applied(frame):
    """Return a helper that maps each input string to the result of an expression on column `t`."""

    def evaluate(expression, inputs):
        return dict(
            frame("t string", *[(text,) for text in inputs])
            .select("t", expression)
            .collect()
        )

    return evaluate


def test_safe_int_accepts_only_signed_ascii_digits(applied):
    valid = {"02": 2, "+1": 1, " -7\t": -7, "9223372036854775807": 2**63 - 1}
    invalid = [
        "1.0",
        "1e0",
        "x",
        "",
        None,
        "9223372036854775808",
        "١",
        "\x001",
        "1 1",
        "-",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert applied(F.expr(macros.safe_int("t")), expected) == expected


def test_safe_int_rounds_doubles_to_nearest_integer(frame):
    doubles_df = frame("x double", (1.7,), (-2.5,), (1e30,))
    assert [
        n for (n,) in doubles_df.selectExpr(macros.safe_int("x", "double")).collect()
    ] == [
        2,
        -3,
        None,
    ]


def test_decode_escapes_codes_and_labels(applied):
    decoded = F.expr(macros.decode("t", {"o'clock": "back\\slash", "Y": "yes"}, "?"))
    expected = {"o'clock": "back\\slash", "Y": "yes", "y": "?", "Y ": "?", None: "?"}
    assert applied(decoded, expected) == expected


def test_sql_functions_decode_custom_and_builtin_mappings(spark):
    macros.register_sql_functions(spark)
    row = spark.sql(
        "SELECT decode_code(2, map(1, 'a', 2, 'b'), '-'), decode_code(NULL, map(1, 'a'), '-'), "
        "payment_label(safe_int(' 6')), rate_label(99), flag_label('Y')"
    ).first()
    assert tuple(row) == ("b", "-", "Voided trip", "EMPTY", "store and forward trip")


def test_surrogate_keys_distinguish_null_positions(frame):
    pairs_df = frame(
        "a int, b int", (1, None), (None, 1), (None, None), (1, 1), (11, None)
    )
    keys = [
        key for (key,) in pairs_df.selectExpr(macros.surrogate_key("a", "b")).collect()
    ]
    assert len(set(keys) - {None}) == 5


def test_aggregates_are_exact_and_return_null_for_all_null_input(frame):
    amounts_df = frame("x double, y double", (0.1, None), (0.2, None), (5e-10, None))
    totals = amounts_df.agg(exact_sum("x"), exact_sum("y"), exact_mean("y")).first()
    assert tuple(totals) == (Decimal("0.300000001"), None, None)


def test_timestamp_in_dst_gap_preserves_hour(frame):
    periods_df = frame("t timestamp_ntz", (datetime(2021, 3, 14, 2, 30),)).select(
        times.period_id("t", "hour"), times.month_of("t"), times.day_of("t")
    )
    assert tuple(periods_df.first()) == (
        "2021031402",
        date(2021, 3, 1),
        date(2021, 3, 14),
    )


def test_date_range_includes_entire_end_date(frame):
    timestamps = [datetime(2019, 6, 30, 23, 59, 59, 999999), datetime(2019, 7, 1), None]
    in_range = times.within_days("t", date(2019, 6, 1), date(2019, 6, 30))
    assert (
        frame("t timestamp_ntz", *[(t,) for t in timestamps]).filter(in_range).count()
        == 1
    )


def test_month_filter_matches_full_months_and_null_timestamps(frame):
    timestamps = [
        datetime(2020, 2, 29, 23, 59),
        datetime(2020, 3, 1),
        datetime.max,
        None,
    ]
    trips_df = frame(f"{GREEN.pickup_time} timestamp_ntz", *[(t,) for t in timestamps])
    assert (
        filter_trips_by_month(
            GREEN, trips_df, ["2020-02-01", "9999-12-01", None]
        ).count()
        == 3
    )


def test_type_inference_requires_strict_formats(applied):
    expected = {
        "-007": "bigint",
        "1.0": "double",
        "-.5": "double",
        "tRuE": "boolean",
        "2020-02-29 23:59:59": "timestamp",
    }
    invalid_formats = [
        "1.",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "NaN",
        "1" * 19,
        "falſe",
        "yes",
        "2020-01-01",
    ]
    invalid_timestamps = [
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 00:00:60",
    ]
    expected |= dict.fromkeys(invalid_formats + invalid_timestamps, "string")
    assert applied(narrowest_type(infer_type_mask(F.col("t"))), expected) == expected


def test_timestamp_strings_are_parsed_as_utc(applied):
    epoch_seconds = F.unix_seconds(parse_text(F.col("t"), "timestamp"))
    assert applied(epoch_seconds, ["1970-01-01 00:01:00"]) == {
        "1970-01-01 00:01:00": 60
    }


def test_json_parsing_validates_entire_document(frame):
    valid = ['{"a": 1}', ' {"a": 1}\n', "[]", "17"]
    # The malformed documents are synthetic test data.
    malformed = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "",
        None,
    ]
    parsed_df = variants.with_parsed_json(
        frame("t string", *[(t,) for t in valid + malformed]), "v", "t"
    )
    assert {
        t for (t,) in parsed_df.filter("v IS NOT NULL").select("t").collect()
    } == set(valid)


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "string",
            {
                '"25"': "25",
                '""': "",
                "25": None,
                "true": None,
                "[]": None,
                "null": None,
            },
        ),
        (
            "double",
            {
                "25": 25.0,
                "0.1": 0.1,
                "1e2": 100.0,
                '"25"': None,
                '"NaN"': None,
                "{}": None,
            },
        ),
        ("double", {"0.00000001": 1e-8, "-31.434259000000004": -31.434259000000004}),
        (
            "bigint",
            {
                "25.00": 25,
                "2500.0": 2500,
                "1e2": 100,
                "0.0": 0,
                "2.5": None,
                '"2"': None,
            },
        ),
        (
            "bigint",
            {
                "9007199254740993": 2**53 + 1,
                "1e30": None,
                "0.00000001": None,
                "9" * 20: None,
            },
        ),
        ("boolean", {"true": True, "false": False, '"true"': None, "1": None}),
    ],
)
def test_select_typed_requires_matching_json_type(frame, data_type, expected):
    parsed_df = variants.with_parsed_json(
        frame("t string", *[(t,) for t in expected]), "v", "t"
    )
    typed_df = variants.select_typed(
        parsed_df, ["t"], {"value": (F.col("v"), data_type)}
    )
    assert dict(typed_df.collect()) == expected


@pytest.mark.parametrize("key", ["a", "A b", "a.b", "it's", "", "why?", "名"])
def test_get_at_path_supports_arbitrary_keys(frame, key):
    parsed_df = variants.with_parsed_json(
        frame("t string", (f'{{"{key}": 1, "other": 2}}',)), "v", "t"
    )
    assert (
        parsed_df.select(variants.get_at_path(F.col("v"), [key]).cast("int")).first()[0]
        == 1
    )
