"""Test edge cases of the column expression builders."""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, explode, size

from millrace.functions import arithmetic, id_sets, json_values, parsing, text, times
from millrace.plans.finance import profit_band
from millrace.plans.products import price_tier
from tests.compare import assert_rows, collect_rows

TEXT_CASES = {
    "integer": (
        parsing.parse_integer,
        {
            " -007 ": -7,
            "2147483648": None,
            "1.0": None,
            "\t1": None,
            "1\n": None,
            "٣": None,
        },
    ),
    "decimal": (
        lambda value: parsing.parse_decimal(value, "decimal(4,2)"),
        {
            "-1.005": Decimal("-1.01"),
            "99.995": None,
            "1.": None,
            ".5": None,
            "1e1": None,
        },
    ),
    "whole part": (
        parsing.parse_integer_part,
        {"3.9": 3, "-0.9": 0, "3.x": None, "10 ": 10},
    ),
    "date": (
        parsing.parse_date,
        {
            " 2024-02-29 ": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-9": None,
            "2024": None,
        },
    ),
    "time": (
        lambda value: parsing.parse_time(value, "dd.MM.yyyy HH:mm:ss"),
        {
            "01.02.2024 03:04:05": datetime(2024, 2, 1, 3, 4, 5),
            "01x02x2024 03:04:05": None,
        },
    ),
    "bool": (parsing.parse_bool, {" Yes ": True, "F": False, "2": None, "": None}),
    "price": (parsing.parse_price, {"12\xa0990 ₽": 12990, "-1,50": 150, "free": None}),
    "discount": (
        parsing.parse_discount,
        {"−35%": 35, " +5 ": 5, "--5%": None, "5-": None},
    ),
    "count": (
        lambda value: parsing.parse_count(value, "no"),
        {"no": 0, "12": 12, "No": None},
    ),
    "strip": (text.strip, {"\u3000\t a b\xa0\n": "a b", "\u200ba": "\u200ba"}),
    "null words": (
        text.tokens_to_null,
        {" NaN ": None, "  ": None, " nano ": " nano "},
    ),
    "list": (
        lambda value: text.split_list(value, "|"),
        {"a||b|": ["a", "", "b", ""], "": [""]},
    ),
    "header": (
        text.normalized_name,
        {" Чистая  прибыль, ₽ ": "чистая_прибыль", "(a)__b": "_a_b"},
    ),
    "csv": (
        text.csv_fields,
        {
            'a,"b,""c""", "d",': ["a", 'b,"c"', ' "d"', ""],
            '"a"b,"open,x': ["ab", "open,x"],
        },
    ),
    "long csv": (
        lambda value: size(text.csv_fields(value)),
        {'"' + 'x""' * 100_000 + '",y': 2},
    ),
    "request": (
        lambda value: array(*text.request_parts(value)),
        {" GET \t/a?b HTTP/1.1": ["GET", "/a?b"], "GET ": [None, None]},
    ),
    "last segment": (
        text.url_key,
        {"https://a/catalog/rings/": "rings", "rings": "rings"},
    ),
    "marker": (
        lambda value: text.url_key(value, "/p/"),
        {"/p/1/p//2/": "2", "/q/1": None},
    ),
    "epoch": (
        lambda value: times.epoch_seconds(value.cast("timestamp_ntz")),
        {"9999-12-31 23:59:59.999999": Decimal("253402300799.999999")},
    ),
    "week": (
        lambda value: times.week_start(value.cast("date")),
        {"2024-07-07": date(2024, 7, 1), "2024-07-08": date(2024, 7, 8)},
    ),
    "tier": (
        lambda value: price_tier(value.try_cast("int"), null_label="None"),
        {
            "-1": "Budget",
            "1000": "Medium",
            "5000": "Medium",
            "5001": "Premium",
            "": "None",
        },
    ),
    "band": (
        lambda value: profit_band(
            value.try_cast("int"), cuts=(1, 2), null_label="None"
        ),
        {
            "1": "Низкоприбыльный",
            "2": "Среднеприбыльный",
            "0": "Нулевая прибыль",
            "": "None",
        },
    ),
    "one JSON object": (
        lambda value: json_values.json_integer(
            json_values.parse_object(value, ["a"])["a"]
        ),
        {
            ' {"a": 1}\n': 1,
            '{"a": 1, "a": 2}': 2,
            '{"a": 1, "_end": "its own"}': 1,
            '{"a": 1}]': None,
            '{"a": 1}, {"_end": 0}]': None,
            '{"a": 1}]}': None,
            '{"a": 1,}': None,
            r'{"a": "\ud8a", "a": 1}': None,
            '{"a": 1, "b": NaN}': None,
            '{"a": 1.0}': None,
        },
    ),
}


@pytest.mark.parametrize("name", TEXT_CASES)
def test_expression(frame, name):
    build_expr, cases = TEXT_CASES[name]
    input_df = frame("value string", *[[value] for value in cases])
    assert_rows(input_df.select("value", build_expr(col("value"))), cases.items())


def test_json_validation_matches_python_parser(frame):
    # Single-character insertions, deletions and substitutions at each offset of a sample document.
    valid_json = (
        r'{"a": "x\u0451\n", "b": [1.5e3, {"c": null}], "skipped": {"d": ["\t", true]}}'
    )
    bodies = {
        valid_json[:offset] + inserted + valid_json[offset + num_removed :]
        for offset in range(len(valid_json) + 1)
        for num_removed in (0, 1)
        for inserted in ["", *'{}[]",:\\0-.e \t\x00']
    }

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    parsed = json_values.parse_object("body", ["a", "b"])
    validity_df = frame("body string", *[[body] for body in bodies]).select(
        "body", parsed.isNotNull()
    )
    assert_rows(validity_df, [(body, is_json_object(body)) for body in bodies])


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        parsing.parse_as("value", "binary")


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)


def test_rounded_ratio_matches_exact_arithmetic(frame):
    randint = random.Random(1).randint
    pairs = [(randint(-3000, 3000), randint(1, 40) * (-1) ** n) for n in range(500)]
    pairs += [(10**15 * 5 - 1, 10**18), (10**15 * 5, 10**18), (-201, 200)]
    input_df = frame("a bigint, b bigint", *pairs, (1, 0), (None, 1))
    expected = [[round_half_away_from_zero(Fraction(a, b), 2)] for a, b in pairs] + [
        [None]
    ] * 2
    assert_rows(input_df.select(arithmetic.rounded_ratio("a", "b", 2)), expected)


def test_ratio_half_even_rounds_ties_to_even(frame):
    pairs = [(a, b) for a in range(30) for b in range(1, 9)] + [(2**63 - 1, 2)]
    rounded_df = frame("a bigint, b bigint", *pairs, (1, 0)).select(
        "a", "b", arithmetic.ratio_half_even(col("a"), col("b"))
    )
    assert_rows(
        rounded_df, [(a, b, round(Fraction(a, b))) for a, b in pairs] + [(1, 0, None)]
    )


def test_mean_uses_decimal_representation_of_doubles(frame):
    rng = random.Random(2)
    groups = [
        [1.0, 1.01],
        [1e10, 3.015, -1e10],
        [-1e17, -3.015, 1e17],
        [1e40, 3.015, -1e40],
    ]
    groups += [
        [20.0, -0.01],
        [-20.0, 0.01],
        [123456789012.005],
        [9e17] * 30,
        [1e30, 3e30],
    ]
    groups += [
        [rng.randint(-9999, 9999) / 1000 for _ in range(n % 4 + 1)] for n in range(300)
    ]
    rows = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    grouped = frame("key int, x double", *rows, (-1, None)).groupBy("key")
    exact_means = [
        sum(Fraction(repr(value)) for value in group) / len(group) for group in groups
    ]
    expected = {
        key: float(round_half_away_from_zero(mean, 2))
        for key, mean in enumerate(exact_means)
    }
    assert dict(
        collect_rows(grouped.agg(arithmetic.rounded_decimal_mean("x", 2)))
    ) == expected | {-1: None}


def test_body_mass_index_handles_extreme_values(frame):
    cases = {
        (4.02, 2.0): 1.01,
        (9.045e30, 3e15): 1.01,
        (4.9245e-29, -7e-15): 1.01,
        (1.0, 1e-10): 1e20,
        (1e20, 1e5): 1e10,
        (1.0, 0.0): None,
        (None, 1.0): None,
    }
    bmi_df = frame("w double, h double", *cases).select(
        "*", arithmetic.body_mass_index("w", "h")
    )
    assert_rows(bmi_df, [(*case, bmi) for case, bmi in cases.items()])


def test_id_sets_support_full_64_bit_range(frame):
    ids = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    bitmaps_df = (
        frame("id bigint", *[[member] for member in ids * 2])
        .groupBy(id_sets.id_block("id").alias("block"))
        .agg(id_sets.collect_bits("id").alias("bits"))
    )
    assert collect_rows(bitmaps_df.agg(id_sets.set_size("bits"))) == [(len(ids),)]
    assert_rows(
        bitmaps_df.select(explode(id_sets.bitmap_to_ids("block", "bits"))),
        [[n] for n in ids],
    )
