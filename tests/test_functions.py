import datetime as dt
import json

from pyspark.sql import functions as F

from noontable.functions import dates, numbers, text
from noontable.functions.json import parse_json_array_sql
from noontable.operators.calories import estimate_calories
from noontable.queries.votes import reactions_extract
from noontable.sources.schemas import CALORIES_SCHEMA
from tests.building import read


def assert_maps_values(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_parses_lira_amounts(spark):
    cases = {
        "275 ₺": 275.0,
        "275,50₺": 275.5,
        "1.234,56 ₺": 1234.56,
        "12.50 ₺": 1250.0,
        "2 kişilik 300 ₺ 275 ₺": 300.0,
        "1,2,3 ₺": 2.3,
        "₺275": None,
        "275 TL": None,
        "": None,
        None: None,
    }
    assert_maps_values(spark, numbers.lira_amount, cases)


def test_parses_plain_numbers(spark):
    assert_maps_values(
        spark,
        numbers.plain_integer,
        {" +7 ": 7, "-0": 0, "1.0": None, "9" * 19: None, "٣": None},
    )
    assert_maps_values(
        spark, numbers.plain_decimal, {" 7.5 ": 7.5, "-.5": -0.5, "7.": 7.0}
    )
    assert_maps_values(
        spark, numbers.plain_decimal, dict.fromkeys([".", "1e3", "12d", "12,5", "nan"])
    )
    assert_maps_values(
        spark,
        numbers.plain_count,
        {"0": 0, "02": 2, "-1": None, " 2": None, "2\n": None, "1" * 19: None},
    )


def test_formats_prices_without_trailing_zeros(spark):
    cases = {
        275.0: "275",
        300.0: "300",
        1040.5: "1040.5",
        0.05: "0.05",
        0.0: "0",
        2e7: "20000000",
        None: "?",
    }
    assert_maps_values(spark, numbers.price_text, cases, "double")


def test_rounds_half_up_despite_floating_point_error(spark):
    assert_maps_values(
        spark,
        numbers.to_two_decimals,
        {0.1 + 0.2: 0.3, 1.005: 1.01, 2.675 - 1e-13: 2.68},
        "double",
    )


def test_lowercase_maps_turkish_capitals_to_single_characters(spark):
    assert_maps_values(
        spark,
        text.lowercase,
        {"İÇ PİLAV": "iç pilav", "ISPANAK ı": "ispanak ı", "ÉΩЖ🍗": "éωж🍗"},
    )


def test_tokenization_preserves_combining_marks(spark):
    assert_maps_values(
        spark, text.words, {"Köfte & 2 köfte-ET": ["köfte", "et"], "42": []}
    )


def test_normalizes_case_diacritics_and_whitespace(spark):
    cases = {
        " İÇ  Pilavı ": "ic pilavi",
        "Köfte": "kofte",
        "ﬁle": "file",
        "̈": "",
        "": "",
        None: None,
    }
    assert_maps_values(spark, text.fold_spelling, cases)


def test_workdays_skip_weekends_before_and_after_unix_epoch(spark):
    days = [dt.date(1969, 12, 20) + dt.timedelta(offset) for offset in range(30)]
    next_workday = {
        day: day + dt.timedelta(7 - day.weekday() if day.weekday() > 4 else 0)
        for day in days
    }
    assert_maps_values(
        spark,
        lambda day: dates.from_workday_number(dates.to_workday_number(day)),
        next_workday,
        "date",
    )


def test_zoned_timestamps_respect_daylight_saving_time(spark):
    def get_utc_hour(day):
        return F.hour(dates.make_zoned_timestamp(day, dt.time(11, 30), "Europe/Berlin"))

    assert_maps_values(
        spark, get_utc_hour, {dt.date(2025, 3, 28): 10, dt.date(2025, 3, 31): 9}, "date"
    )


def test_parses_only_well_formed_json_arrays(spark):
    # The malformed documents are synthetic test data.
    cases = {
        ' [ {"n": 1, "more": [2]} ] ': [1],
        '[{"n": "1"}, 5, null, {"n": 2}]': [None, None, None, 2],
        "[]": [],
        '{"n": 1}': None,
        '[{"n": 1}] x': None,
        '[{"n": 1}],"x":1': None,
        '[{"n": 1}],"value":[]': None,
        '[{"n": 1}],"x":null}}': None,
        '[{"n": 1}]]': None,
        r'["{\"n\":4}", "{\u0022n\u0022:5}", {"m": "\"\\", "\u006e": 6}]': [
            None,
            None,
            6,
        ],
        '[{"n": 1}, {"n": 2': None,
        '[{"n": 1,, "m": 2}]': None,
        "[{'n': 1}]": None,
        "": None,
        None: None,
    }
    assert_maps_values(
        spark,
        lambda _: F.expr(parse_json_array_sql("value", "n: bigint") + ".n"),
        cases,
    )


def test_payload_parsing_rejects_trailing_data_and_ignores_double_encoded_json(
    spark, make_dir
):
    reaction = {"name": "one", "users": ["A"]}
    payloads = [
        json.dumps({"ok": True, "reactions": [reaction]}) + ',"x":1',
        json.dumps({"ok": True, "reactions": json.dumps([reaction])}),
        json.dumps(
            {
                "ok": True,
                "reactions": [json.dumps(reaction), {"name": "two", "users": ['B"']}],
            }
        ),
    ]
    data_dir = make_dir(
        reaction_payloads=[
            read(day, payload=payload) for day, payload in enumerate(payloads)
        ]
    )
    assert reactions_extract(spark, data_dir).select(
        "emoji_name", "user_id"
    ).collect() == [("two", 'B"')]


def test_calorie_estimation_rules(spark):
    cases = {
        "Kuzu Tandır ve İç Pilav": 700,
        "Kıymalı Lazanya": 720,
        "Et Sote": 350,
        "Poşet Çay": 350,
        "Etli Nohut": 300,
        "Patates Salatası": 250,
        "Mercimek Çorbası": 280,
        "Tavuk Suyu Çorbası": 260,
        "Kabak Mücver": 320,
        "Çikolatalı Puding": 90,
        "Ispanak": 300,
        "Yoğurtlu ıspanak": 100,
        "x" * 20_000 + " humus": 200,
        "": 300,
    }
    catalog_df = spark.createDataFrame(
        [{"dish": dish} for dish in cases], CALORIES_SCHEMA
    )
    assert (
        dict(estimate_calories(catalog_df).select("dish", "approx_calories").collect())
        == cases
    )
