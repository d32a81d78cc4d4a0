"""Compare the cleaning and parsing rules with pure Python reference implementations on thousands of random strings."""

import random
import string
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from fleetlake.bronze.deliveries import bronze_load_brand_keywords
from fleetlake.functions import parsing, text
from fleetlake.sources.csv_files import read_csv, write_csv
from tests.compare import collect_by_key
from tests.made_up import delivered_file_rows, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

LETTERS = [*"aZçÃÿßǆıİΣ1×🚚\u0301", *string.punctuation, *" \t\n\xa0\u2003\u200b\x1f"]


def random_strings(tokens: list[str], max_tokens: int) -> list[str]:
    rng = random.Random(0)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
            for _ in range(5000)
        }
    )


def is_number(value: str) -> bool:
    return value.isascii() and value.isdigit()


def plain_title(raw: str) -> str:
    delimiters = set(text.WHITE_SPACE + string.punctuation) - set("'`=")
    lower = raw.strip(text.WHITE_SPACE).lower()
    return "".join(
        char.upper() if previous in delimiters else char
        for previous, char in zip(" " + lower, lower)
    )


def plain_name(raw: str) -> str:
    filtered = "".join(
        char for char in raw if char in string.ascii_letters + " " or "À" <= char <= "ÿ"
    )
    return plain_title(" ".join(filtered.split()))


def plain_money(raw: str) -> Decimal | None:
    number = (
        raw.replace("R$", "").replace(".", "").replace(",", ".").strip(text.WHITE_SPACE)
    )
    unsigned = number[1:] if number.startswith(("+", "-")) else number
    if not is_number(unsigned.replace(".", "", 1)):
        return None
    amount = Decimal(number).quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=200))
    return amount if amount.adjusted() < 29 else None


def plain_date(raw: str) -> date | None:
    parts = raw.strip(text.WHITE_SPACE).split("/")
    if (
        len(parts) != 3
        or not all(map(is_number, parts))
        or max(map(len, parts[:2])) > 2
        or len(parts[2]) != 4
    ):
        return None
    try:
        return date(*map(int, reversed(parts)))
    except ValueError:
        return None


def reference_csv_fields(line: str) -> list[str | None] | None:
    """Split a CSV line on commas preceded by an even number of quotes. Return None if the line is malformed."""
    delimiter_positions = [
        index
        for index, char in enumerate(line)
        if char == "," and line.count('"', 0, index) % 2 == 0
    ]
    fields = []
    for start, end in zip(
        [-1, *delimiter_positions], [*delimiter_positions, len(line)]
    ):
        field = line[start + 1 : end]
        if '"' not in field:
            fields.append(field or None)
        elif (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        ):
            fields.append(field[1:-1].replace('""', '"'))
        else:
            return None
    return fields


RULES = {
    text.clean: (
        lambda raw: raw.strip(text.WHITE_SPACE).upper(),
        random_strings(LETTERS, 6),
    ),
    text.title: (plain_title, random_strings(LETTERS, 8)),
    text.person_name: (plain_name, random_strings([*LETTERS, *"  aa"], 20)),
    parsing.parse_money: (
        plain_money,
        random_strings(["R$", *".,,+- \xa0e05٣", "4999999995", "9" * 14], 6),
    ),
    parsing.parse_date: (
        plain_date,
        random_strings(
            [*"/1 \t", "29/", "31/", "02/", "1/", "0/", "1900", "2000", "0004"], 4
        ),
    ),
}


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.__name__)
def test_rule_matches_python_reference_on_random_text(spark, rule):
    reference_fn, values = RULES[rule]
    result_df = spark.createDataFrame(
        [(value,) for value in values], "raw string"
    ).withColumn("read", rule("raw"))
    actual = collect_by_key(result_df, "raw", "read")
    assert [
        (value, actual[value])
        for value in values
        if actual[value] != reference_fn(value)
    ] == []
    assert any(actual.values())


def test_csv_parsing_matches_python_reference_on_random_lines(spark, tmp_path):
    lines = random_strings([*'"",,a \\\r'], 8)
    delivery_rows = delivered_file_rows(
        1, "ref_marcas", "palavra_chave,marca_normalizada", *lines
    )
    loaded_df = bronze_load_brand_keywords(
        spark, write_tables(tmp_path, lines=delivery_rows)
    )
    records = {
        line_number: tuple(reference_csv_fields(line) or ())
        for line_number, line in enumerate(lines, start=2)
    }
    expected = {
        line_number: fields
        for line_number, fields in records.items()
        if len(fields) == 2
    }
    assert (
        expected
        and collect_by_key(loaded_df, "num_linha", "palavra_chave", "marca_normalizada")
        == expected
    )


def test_csv_round_trip_preserves_random_text(spark, tmp_path):
    values = random_strings([*'"",a #\\\r\n\t\0\x1a\x85\u2028\ufeff'], 5)
    df = spark.createDataFrame(
        [(value, n, value) for n, value in enumerate(values)],
        "a string, n int, z string",
    )
    write_csv(df, f"{tmp_path}/out")
    actual = collect_by_key(
        read_csv(spark, f"{tmp_path}/out", df.schema), "n", "a", "z"
    )
    assert [
        (value, actual.get(n))
        for n, value in enumerate(values)
        if actual.get(n) != (value, value)
    ] == []
