"""Tests for cleaning rules, quality flags and row fingerprints. The corrupt text is synthetic."""

import hashlib
import unicodedata
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.functions.contacts import real_phone, web_host, web_site
from lauter.functions.dates import processing_time
from lauter.functions.numbers import number_text, parse_number, round_coordinate
from lauter.functions.text import (
    dial_characters,
    fold,
    strip_spaces,
    title_case,
    trigrams,
)
from lauter.operators.cleaning import (
    FLAG_COLUMNS,
    dimension_rows,
    normalize,
    resolve_fields,
)
from tests.builders import archive, listing, run
from tests.comparison import rows_of


def apply_column_function(spark, function, values, data_type="string") -> list:
    input_df = create_small_df(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in input_df.select(function("value")).collect()]


def collect_cleaned_records(spark, *records, **options) -> list:
    return normalize(
        resolve_fields(archive(spark, (run(1), records)), **options)
    ).collect()


def collect_fingerprints(spark, *records) -> list[str]:
    return [
        row.hash_merge
        for row in dimension_rows(archive(spark, (run(1), records))).collect()
    ]


CASES = {
    strip_spaces: {" a ": "a", "\ta\n": "\ta\n", "\xa0a": "\xa0a", "  ": ""},
    title_case: {
        " winston-salem ": "Winston-salem",
        "o'fallon": "O'fallon",
        "McALLEN": "Mcallen",
        "USA": "Usa",
        "a  b\tc\xa0d": "A  B\tc\xa0d",
        "ǆungla ßee ΟΔΟΣ": "ǅungla Ssee Οδος",
    },
    dial_characters: {
        "+1 (555) 010-2000 x7": "+155501020007",
        "1+2": "1+2",
        "n/a": "",
        "５": "",
    },
    parse_number: {
        "\t1.5\n": 1.5,
        "-.5e1": -5.0,
        "Infinity": float("inf"),
        **dict.fromkeys(["", "n/a", "1,5", "1.5d", "2F", "0x1p3", "1_0", "１"]),
        **dict.fromkeys(["inf", "-infinity", "nan", "\x011", "1e", "."]),
    },
    trigrams: {"ab": [], "aaaa": ["aaa"], "a🍺b𝔅": ["a🍺b", "🍺b𝔅"]},
    real_phone: {"5550100": "5550100", "+555010": None, "+0000000": None},
    web_host: {
        " HTTPS://WWW.A.example:80/x ": "a.example",
        "www.www.a.example?q": "www.a.example",
        "none/page.html": None,
        "ftp://a.example": None,
    },
    web_site: {"http://www.a.example/B//": "a.example/b", "www.none": None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_cleaning_rule(spark, function):
    cases = {**CASES[function], None: None}
    assert apply_column_function(spark, function, cases) == list(cases.values())


@given(st.lists(st.decimals(-200, 200, places=7), min_size=200))
@example(
    [Decimal(text) for text in ("4.0316765", "-4.0316765", "0.0000005", "-0.0000004")]
)
def test_coordinates_round_half_away_from_zero(spark, numbers):
    rounded = apply_column_function(
        spark, lambda text: round_coordinate(parse_number(text)), map(str, numbers)
    )
    assert rounded == [
        float(n.quantize(Decimal("1e-6"), ROUND_HALF_UP)) for n in numbers
    ]


def test_numbers_are_formatted_with_shortest_representation(spark):
    texts = [
        "12.0",
        "0.0",
        "0.001",
        "4.3E-4",
        "9999999.5",
        "1.25E7",
        "2.0E23",
        "-8.41E21",
    ]
    texts += ["1.801778255624907E16", "-Infinity", "NaN"]
    assert (
        apply_column_function(spark, number_text, map(float, texts), "double") == texts
    )


@given(st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=100))
@example(["São-Paulo", "한국", unicodedata.normalize("NFD", "한국")])
@example(["Ø½ �", "İ", "ΟΔΟΣ"])
def test_folding_keeps_decomposed_letters_and_numbers(spark, texts):
    def reference_fold(text: str) -> str:
        lowercased = unicodedata.normalize("NFD", text).lower()
        return "".join(c for c in lowercased if unicodedata.category(c)[0] in "LN")

    assert apply_column_function(spark, fold, texts) == list(map(reference_fold, texts))


def test_falls_back_to_legacy_fields_only_when_null(spark):
    fallback_row, no_fallback_row = collect_cleaned_records(
        spark,
        listing("a", state_province=None, state="old", address_1=None, street="Old Rd"),
        listing(
            "b",
            state_province="",
            state="old",
            address_1="",
            street="Old Rd",
            address_3=" x",
        ),
    )
    assert (fallback_row.state, fallback_row.address) == ("Old", "Old Rd")
    assert (no_fallback_row.state, no_fallback_row.address) == ("", ",  x")


def test_missing_address_counts_as_present_unless_strict(spark):
    (lenient,) = collect_cleaned_records(spark, listing("a", address_1=None))
    (strict,) = collect_cleaned_records(
        spark, listing("a", address_1=None), strict_address=True
    )
    assert (lenient.address, lenient.has_address) == ("", True)
    assert (strict.address, strict.has_address) == (None, False)


def test_quality_flags(spark):
    cases = [
        ({"city": "S�o"}, {"has_proper_encoding"}),
        ({"address_3": "�"}, {"has_proper_encoding"}),
        ({"website_url": "�", "street": "�", "state": "�"}, set()),
        ({"name": None, "city": None, "website_url": "", "latitude": "999"}, set()),
        ({"longitude": "n/a", "website_url": None}, {"has_geolocation", "has_website"}),
    ]
    rows = collect_cleaned_records(
        spark, *(listing("a", **overrides) for overrides, _ in cases)
    )
    false_flags = [
        {flag for flag in FLAG_COLUMNS if row[flag] is not True} for row in rows
    ]
    assert false_flags == [expected for _, expected in cases]


def test_fingerprint_format(spark):
    record = listing("a", latitude="0.00043", longitude="-0.0", website_url=None)
    hash_input = (
        "Brewery a||micro||1 Mill Lane||00100||Alderport||North||Examplia||4.3E-4||0.0||5550100"
        "||||true||true||true||false"
    )
    assert collect_fingerprints(spark, record) == [
        hashlib.sha256(hash_input.encode()).hexdigest()
    ]


def test_fingerprint_ignores_key_formatting_and_null_vs_empty(spark):
    base, same, different = collect_fingerprints(
        spark,
        listing("a", name="X", phone=None),
        listing("b", name=" X ", phone="", city="ALDERPORT", latitude="50.50000001"),
        listing("a", name="x", phone=None),
    )
    assert base == same != different


def test_dimension_rows_set_ingestion_timestamp_and_nullify_empty_partition_values(
    spark,
):
    records_df = archive(
        spark, (run(2), [listing("a", country=" ", state_province="", city="")])
    )
    timestamp = processing_time(datetime(2025, 5, 6, 7, tzinfo=UTC))
    (default_row,) = rows_of(dimension_rows(records_df))
    (override_row,) = rows_of(dimension_rows(records_df, timestamp))
    assert (default_row["country"], default_row["state"], default_row["city"]) == (
        None,
        None,
        "",
    )
    assert default_row["ingestion_timestamp"] == datetime(2025, 3, 2)
    assert override_row["ingestion_timestamp"] == datetime(2025, 5, 6, 7)


def test_processing_time_is_constant_and_rejects_naive_datetime(spark):
    distinct_count_df = spark.range(0, 100, 1, 4).select(
        F.count_distinct(processing_time())
    )
    assert distinct_count_df.first()[0] == 1
    with pytest.raises(ValueError, match="time zone"):
        processing_time(datetime(2025, 1, 1))
