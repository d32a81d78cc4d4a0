"""Unit tests for column expressions. All values are synthetic, and some are intentionally malformed."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import dates, measures, parsing, rules, text
from fleetlake.functions.keys import surrogate_key
from tests.compare import collect_by_key, collect_rows
from tests.made_up import utc_time

pytestmark = pytest.mark.usefixtures("side_by_side")

EXAMPLES = {
    text.trimmed: {
        "\t\xa0 a b\u2003\n": "a b",
        "\u3000": "",
        "\u200ba\x1f": "\u200ba\x1f",
    },
    text.clean: {
        " não\xa0": "NÃO",
        "na\u0303o": "NA\u0303O",
        "straße": "STRASSE",
        "i": "I",
        "": "",
    },
    text.lowered: {" Ana@Correio.TEST\t": "ana@correio.test"},
    text.title: {
        " FOZ DO IGUAÇU ": "Foz Do Iguaçu",
        "santa-bárbara d'oeste/sp": "Santa-Bárbara D'oeste/Sp",
        "a\xa0b\tc  d": "A\xa0B\tC  D",
        "a=b`c_d(e)\\f": "A=b`c_D(E)\\F",
        "--água 1a": "--Água 1a",
        "": "",
    },
    text.digits: {"(011) 9-87": "011987", "n/d": "", "١٢3": "3"},
    text.token: {"r-440 a6x4": "R440A6X4", "Furgão": "FURGO", "--": ""},
    text.words: {"Gol 1.6 gol-x": ["GOL", "1", "6", "X"], "": []},
    text.plate_key: {
        " abc-1234\t": "ABC1234",
        "ABC 1234": "ABC 1234",
        "- A": " A",
        "-": "",
    },
    text.person_name: {
        "  JOÃO   d'ávila 2º*": "João Dávila",
        "ana\tmaria\xa0luz": "Anamarialuz",
        "123": "",
    },
    text.model_name: {"gol 1.6 - flex.": "GOL 1 6   FLEX"},
    parsing.parse_money: {
        "R$ 1.234,50": Decimal("1234.5"),
        "R$\xa085": 85,
        "-R$,5": Decimal("-0.5"),
        "1.5": 15,
        "0,0000000005": Decimal("1e-9"),
        "-0,0000000005": Decimal("-1e-9"),
        "9" * 29: Decimal("9" * 29),
        **dict.fromkeys(
            ("", "R$ -", "r$ 5", "1e3", "1,2,3", "1 000", ",", "9" * 30, "R.$5")
        ),
    },
    parsing.parse_date: {
        "5/3/2024": date(2024, 3, 5),
        "\xa005/03/2024\t": date(2024, 3, 5),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "01/01/0001": date(1, 1, 1),
        **dict.fromkeys(
            (
                "",
                "29/02/2023",
                "05/03/24",
                "2024-03-05",
                "01/01/0000",
                "0/1/2024",
                "05/03/2024 10:00",
            )
        ),
    },
    parsing.parse_stamp: {
        "2025-01-31 23:59:59 UTC": utc_time("2025-01-31 23:59:59"),
        "2025-01-31 00:00:00.5 UTC": utc_time("2025-01-31 00:00:00.500"),
        **dict.fromkeys(
            (
                "",
                "2025-01-31 00:00:00",
                "2025-02-29 00:00:00 UTC",
                "2025-01-31 24:00:00 UTC",
            )
        ),
    },
    parsing.parse_year: {
        "2020": 2020,
        "007": 7,
        **dict.fromkeys(("", "20200", "-1", " 1", "1\n")),
    },
    rules.vehicle_line: {
        " caminhão": "PESADOS",
        "CAMINHAO": "CAMINHAO",
        "Particular": "LEVES",
        "guindaste hid veic md 45007": "CARRETAS",
        "motos": "MOTOS",
    },
    rules.says_yes: {" sim": True, "NÃO": False, "S": False, None: False},
    rules.accreditation: {"sim": "AZIMUTE", "AZIMUTE": None, "NÃO": None},
    rules.stated_brand: {
        "alfa-beta": "ALFA-BETA",
        " ": "",
        "outros": None,
        "IMP/OUTROS": None,
    },
    rules.known_brand: {"alfa": "ALFA", " ": None, "outros": None},
    surrogate_key: {
        "abc": "900150983cd24fb0d6963f7d28e17f72",
        "": "d41d8cd98f00b204e9800998ecf8427e",
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_returns_expected_values_regardless_of_session_config(
    spark, unusual_spark, function
):
    expected = {None: None} | EXAMPLES[function]
    for session in (spark, unusual_spark):
        input_df = session.range(1).select(
            F.explode(F.lit(list(expected))).alias("raw")
        )
        assert (
            collect_by_key(input_df.withColumn("read", function("raw")), "raw", "read")
            == expected
        )


def test_whitespace_regex_matches_whitespace_character_set(spark):
    characters = spark.range(1).select(
        F.explode(F.split(F.lit("".join(map(chr, range(0x3100)))), "")).alias("c")
    )
    whitespace_df = characters.where(F.col("c").rlike(text.ANY_SPACE))
    assert {c for (c,) in collect_rows(whitespace_df)} == set(text.WHITE_SPACE)


def test_long_text_is_not_truncated(spark):
    long_text_df = spark.range(1).select(F.repeat(F.lit("ab  c*"), 50_000).alias("raw"))
    assert (
        long_text_df.select(text.person_name("raw")).first()[0]
        == "Ab" + " Cab" * 49_999 + " C"
    )


def test_composite_key_is_null_if_any_part_is_null(spark):
    key_parts = spark.createDataFrame(
        [("ab", "c"), ("ab", None)], "one string, two string"
    )
    assert collect_by_key(
        key_parts.withColumn("id", surrogate_key("one", "two")), "two", "id"
    ) == {
        "c": "900150983cd24fb0d6963f7d28e17f72",
        None: None,
    }


def test_day_and_month_boundaries_use_utc(unusual_spark):
    timestamps = unusual_spark.range(-1, 1).select(
        F.timestamp_micros("id").alias("time")
    )
    day = dates.utc_day("time")
    result = timestamps.select(
        day, dates.format_month(day), dates.month_start(dates.month_index(day))
    )
    assert collect_rows(result) == [
        (date(1969, 12, 31), "1969-12", date(1969, 12, 1)),
        (date(1970, 1, 1), "1970-01", date(1970, 1, 1)),
    ]


@pytest.mark.parametrize(
    ("days", "mean"),
    [
        ({1: 17, 2: 3}, 1.2),
        ({-1: 1, 0: 3}, -0.3),
        ({1: 1, None: 1, 2: 1}, 1.5),
        ({None: 1}, None),
    ],
)
def test_weighted_mean_rounds_half_away_from_zero(spark, days, mean):
    input_df = spark.createDataFrame(list(days.items()), "days int, copies long")
    assert (
        input_df.agg(measures.rounded_weighted_mean("days", "copies", 1)).first()[0]
        == mean
    )


def test_subtract_money_preserves_decimal_scale(spark):
    amounts = (
        parsing.parse_money(F.lit(amount)) for amount in ("1,000000003", "1,000000001")
    )
    assert spark.range(1).select(measures.subtract_money(*amounts)).first()[
        0
    ] == Decimal("2e-9")


@pytest.mark.parametrize(
    ("amount", "count", "product"),
    [
        ("1,999999999", 3, "5.999999997"),
        ("-1,000000001", 10**15 + 1, "-1000000001000001.000000001"),
        ("1" * 27 + ",000000001", 2, "2" * 27 + ".000000002"),
        ("9" * 29 + ",000000001", 1, "9" * 29 + ".000000001"),
    ],
)
def test_multiply_money_preserves_decimal_scale(spark, amount, count, product):
    result = spark.range(1).select(
        measures.multiply_money(parsing.parse_money(F.lit(amount)), F.col("id") + count)
    )
    assert result.dtypes[0][1] == parsing.MONEY_TYPE and result.first()[0] == Decimal(
        product
    )
