"""Test column functions and run configuration with hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, expr, lit

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.functions import text, timing
from hearthwalk.functions.codegen import split_codegen_method, unfused
from tests.builders import CONFIG, make_df


def apply(spark, column_fn, values, dtype="string"):
    df = make_df(spark, [(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_windows_end_the_day_before_the_run():
    assert CONFIG.click_window == DateRange.of(date(2024, 1, 30))
    assert CONFIG.feature_window == DateRange(date(2023, 12, 2), date(2024, 1, 30))
    assert len(CONFIG.feature_window.days()) == 60


@pytest.mark.parametrize(
    "setting",
    [
        {"walk_steps": 0},
        {"decay_base": 1.1},
        {"prediction_weight": -1},
        {"min_items": 26},
    ],
)
def test_run_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        RunConfig(date(2024, 1, 31), **setting)


def test_hit_epoch_seconds_floors_positive_and_negative_offsets(spark):
    expected = {0: 50, 999: 50, 1000: 51, -1: 49, -1000: 49, -1001: 48, None: None}
    seconds = apply(
        spark, lambda ms: timing.hit_epoch_seconds(lit(50), ms), expected, "bigint"
    )
    assert seconds == expected


def test_epoch_millis_ignores_session_time_zone(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(2023, 3, 12, 2, 30, 0, 1_999): 1_678_588_200_001,
    }
    assert apply(spark, timing.epoch_millis, expected, "timestamp_ntz") == expected


def test_number_or_zero_parses_only_plain_integers(spark):
    valid = {"4": 4, " +12 ": 12, "-3": -3, "007": 7, "999999999": 999_999_999}
    invalid = [
        "None",
        "",
        "5 normandie",
        "4+",
        "2.5",
        "1234567890",
        "3\n",
        "\t3",
        "٣",
        None,
    ]
    expected = valid | dict.fromkeys(invalid, 0)
    assert apply(spark, text.number_or_zero, expected) == expected


def test_probability_parses_only_decimals_from_zero_to_one(spark):
    valid = {"0": 0.0, "1.": 1.0, ".5": 0.5, "+25e-2": 0.25}
    expected = valid | dict.fromkeys(
        ["nan", "0,5", "1.01", "-.1", " 0.5", "0.5d", ".", None]
    )
    assert apply(spark, text.probability, expected) == expected


def test_amenity_flags_match_case_sensitive_substrings(spark):
    expected = {"wifi,pool": [1, 1], "WiFi": [0, 0], "whirlpool": [0, 1], None: [0, 0]}
    assert (
        apply(spark, lambda c: array(*text.amenity_flags(c).values()), expected)
        == expected
    )


def test_csv_fields_follow_strict_quoting(spark):
    expected = {
        'a, b,"c,d","e""f"': ["a", " b", "c,d", 'e"f'],
        ',"",': [None, None, None],
        "": [None],
        '""""': ['"'],
    } | dict.fromkeys(['a"b', '"a"b', '"a', ' "a"'])
    assert apply(spark, text.csv_fields, expected) == expected


def test_is_quoted_list_rejects_malformed_lists_and_duplicates(spark):
    invalid = ["[]", "['']", "['a', 'a']", "['a','b']", "['a', 'b", "['a']\n", None]
    expected = {"['a', ', ', '0042']": True} | dict.fromkeys(invalid, False)
    assert apply(spark, text.is_quoted_list, expected) == expected


def test_parses_long_strings_without_truncation(spark):
    ids = [str(number) for number in range(30_000)]
    assert list(apply(spark, text.csv_fields, [",".join(ids)]).values()) == [ids]
    assert list(apply(spark, text.csv_fields, ['"' * 60_002]).values()) == [
        ['"' * 30_000]
    ]
    assert list(apply(spark, text.is_quoted_list, [repr(ids)]).values()) == [True]


def get_generated_code(df):
    debug = df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    return debug.codegenString(df._jdf.queryExecution().executedPlan())


def test_unfused_expression_is_excluded_from_whole_stage_codegen(spark):
    fused_df, unfused_df = (
        spark.range(3).select(expr_fn("id * 98765")) for expr_fn in (expr, unfused)
    )
    assert unfused_df.collect() == fused_df.collect()
    assert "98765" in get_generated_code(
        fused_df
    ) and "98765" not in get_generated_code(unfused_df)


def test_split_codegen_method_preserves_rows_and_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    input_df = (
        session.range(9).selectExpr("id % 3 AS origin", "id").repartition(2, "origin")
    )
    baseline_df, split_df = (
        df.groupBy("origin").sum("id")
        for df in (input_df, split_codegen_method(input_df, "origin"))
    )
    assert sorted(split_df.collect()) == sorted(baseline_df.collect())
    assert "void generate_doConsume" in get_generated_code(split_df)
    assert (
        split_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
