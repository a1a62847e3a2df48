"""Tests for the parsing rules, using examples with explicit expected values."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, concat_ws, lit

from quotelab import schema
from quotelab.functions.dates import parse_date
from quotelab.functions.headers import header_target
from quotelab.functions.numbers import (
    cast_measure,
    parse_decimal,
    parse_report_decimal,
    round_half_even,
)
from quotelab.functions.paths import detect_file_format, extract_path_year
from quotelab.functions.text import SPACE, WHITE_SPACE, decode_dropping_invalid, trim
from quotelab.operators.quality import dataset_overview
from quotelab.operators.session_dates import infer_dates
from quotelab.operators.text_reports import (
    ingest_lines,
    find_rejected_lines,
    with_layout,
)
from quotelab.queries import ingestion
from tests.helpers import evaluate_expression, make_df, make_quote, to_tuples


def assert_evaluates_to(spark, expression, expected):
    assert evaluate_expression(spark, expression, list(expected)) == expected


def test_parse_date(spark):
    expected = dict.fromkeys(
        ["5/3/2020", "5/3/20", "2020-3-5", "5-3-2020", "5-3-20", "2020/3/5"],
        "2020-03-05",
    )
    expected |= dict.fromkeys(
        ["12/31/2020", "20201231", "2020-12-31 10:30:00", "\xa031/12/20 "], "2020-12-31"
    )
    expected |= {
        "1/1/25": "2025-01-01",
        "1/1/26": "1926-01-01",
        "29/02/2020": "2020-02-29",
    }
    expected |= dict.fromkeys(
        ["29/02/2021", "12-31-2020", "1/1/0000", "2020", "5.3.2020", "junk", "", None]
    )
    assert_evaluates_to(spark, lambda text: parse_date(text).cast("string"), expected)


@pytest.mark.parametrize("pivot", [0, 9, 30, 99])
def test_century_pivot_is_configurable(spark, pivot):
    expected = {
        f"1/1/{year:02d}": year + (2000 if year <= pivot else 1900)
        for year in range(100)
    }
    assert_evaluates_to(
        spark, lambda text: F.year(parse_date(text, pivot=pivot)), expected
    )


def test_parses_numbers_in_reports_and_delimited_files(spark):
    def parse_and_cast(cell):
        numbers = parse_report_decimal(cell), parse_decimal(cell)
        return array(
            *(
                cast_measure(name, number)
                for number in numbers
                for name in ("cloture", "nb_transaction")
            )
        )

    expected = {
        "7,810": [7.81, 7, None, 0],
        "-12.9": [-12.9, -12, -12.9, -12],
        "1e3": [1000] * 4,
    }
    expected |= {
        "0": [None, 0, 0, 0],
        "0.000": [None, 0, 0, 0],
        "0.00": [0] * 4,
        " 0": [0] * 4,
        "1e19": [1e19, 0] * 2,
    }
    expected |= dict.fromkeys(
        ["1,234.5", "1d", "N/A", "inf", "1e999", "", None], [None, 0, None, 0]
    )
    assert_evaluates_to(spark, parse_and_cast, expected)


def test_total_is_null_on_int64_overflow(spark):
    overview = dataset_overview(
        make_df(spark, [make_quote(quantite_negociee=2**62, nb_transaction=1)] * 2)
    ).first()
    assert (overview.total_volume, overview.total_trades) == (None, 2)


def test_rounds_half_to_even_within_tolerance(spark):
    assert_evaluates_to(
        spark,
        round_half_even,
        {2.675: 2.68, 2.665: 2.66, 2.6650000005: 2.66, 2.665000002: 2.67, 1e307: 1e307},
    )
    assert (
        math.copysign(1, evaluate_expression(spark, round_half_even, [-0.001])[-0.001])
        == 1
    )


def test_extracts_year_and_format_from_path(spark):
    expected = {
        "2010/a.txt": "2010 legacy",
        "a_19.txt": "2019 revised",
        "a_99.txt": "1999 legacy",
    }
    expected |= {
        "19/a.txt": "legacy",
        "a_123.txt": "legacy",
        "a_202018.txt": "2020 revised",
    }
    expected |= {
        "a 2015.txt": "2015 legacy",
        "2008_2024/a_2019.txt": "2024 legacy",
        "a_2019.csv": "2019 delimited",
    }
    assert_evaluates_to(
        spark,
        lambda path: concat_ws(" ", extract_path_year(path), detect_file_format(path)),
        expected,
    )


def test_header_mapping_uses_first_matching_keyword(spark):
    expected = {
        "Last update": "seance",
        "CODE_VALEUR": "code",
        "Code\xa0ISIN": "code",
        " Symbol ": "code",
    }
    expected |= {
        "Nominal": "plus_bas",
        "Traded value": "capitaux",
        "Clôture": None,
        "Plus bas": None,
        "zip code": None,
    }
    assert_evaluates_to(spark, header_target, expected)


def test_trim_and_regex_match_same_whitespace(spark):
    characters = list(map(chr, range(0x3100)))
    expected = {character: [character in WHITE_SPACE] * 2 for character in characters}
    assert_evaluates_to(
        spark,
        lambda text: array(trim(concat(lit("a"), text)) == "a", text.rlike(SPACE)),
        expected,
    )


def test_decode_drops_invalid_bytes_and_keeps_literal_replacement_characters(spark):
    # These invalid UTF-8 sequences are synthetic.
    malformed = [
        b"SOCI\xc9T\xc9",
        b"\xe2\x82a\xe2\x82\xac",
        b"\xed\xa0\x80",
        b"\xc0\xaf\xc3\xc3\xa9",
    ]
    malformed += [b"\xf0\x9f\x98", b"\xf4\x90\x80\x80"]
    contents = [
        content + suffix for content in malformed for suffix in (b"", b"\xef\xbf\xbd")
    ]
    assert_evaluates_to(
        spark,
        decode_dropping_invalid,
        {content: content.decode(errors="ignore") for content in contents},
    )


@pytest.mark.parametrize(("layout", "column"), [("legacy", 1), ("revised", 2)])
def test_layouts_differ_on_names_and_unpriced_lines(spark, layout, column):
    numbers = "1.0 1,1 0.9 1.2 10 1 11.0"
    long_name = " ".join(["LONG"] * 50_000)
    cases = [
        (
            f"5/1/10 11 001 ALPHA\tBANK {numbers} H",
            ("ALPHA BANK", 1.1),
            ("ALPHA BANK", 1.1),
        ),
        (f"5/1/10 11 001 GROUPE GAMMA {numbers}", "noise", ("GROUPE GAMMA", 1.1)),
        (f"5/1/10 11 001 FONDS 21 {numbers}", ("FONDS", 1.0), ("FONDS", 1.0)),
        (
            f"5/1/10 11 001 FONDS 1234567 {numbers}",
            ("FONDS", 1.0),
            ("FONDS 1234567", 1.1),
        ),
        (f"5/1/10 11 001 {numbers} X", ("", 1.1), "bad_fields"),
        (f"5/1/10 11 001 {numbers}", "bad_fields", "bad_fields"),
        ("5/1/10 11 001 BETA 0.000 0.00 0 0,000 50 2 10.0", ("BETA", 0.0), "unpriced"),
        (
            "5/1/10 11 001 BETA 0 1e999 -0.0 -1e999 50 2 10.0",
            ("BETA", None),
            "unpriced",
        ),
        (f"31/02/2010 11 001 ALPHA {numbers}", "bad_date", "bad_date"),
        ("Erreur de lecture", "no_date", "noise"),
        (f"5/1/10 11 001 {long_name} {numbers}", (long_name, 1.1), (long_name, 1.1)),
    ]
    rows = [
        {"path": "a.txt", "line_no": line_no, "line": case[0]}
        for line_no, case in enumerate(cases)
    ]
    lines_df = with_layout(make_df(spark, rows, schema.REPORT_LINE_SCHEMA), layout)
    actual = {
        row.line_no: (row.valeur, row.cloture)
        for row in ingest_lines(lines_df).collect()
    }
    actual |= {
        row.line_no: row.reason for row in find_rejected_lines(lines_df).collect()
    }
    assert actual == {line_no: case[column] for line_no, case in enumerate(cases)}


def collect_date_guesses(spark, texts):
    inferred_df = infer_dates(
        make_df(spark, [{"seance": text} for text in texts], schema.UNTYPED_ROW_SCHEMA)
    )
    return {
        text: tuple(result)
        for text, *result in to_tuples(
            inferred_df.select("seance_orig", "seance", "reading")
        )
    }


def test_free_form_dates_round_trip(spark):
    days = [
        datetime.date(2023, 1, 1) + datetime.timedelta(offset)
        for offset in range(0, 731, 5)
    ]
    formats = [
        "%d.%m.%Y",
        "%d.%m.%y",
        "%Y.%m.%d",
        "%b %d, %Y",
        "%A, %d %B %Y",
        "%d-%b-%y",
        "%d%b%Y",
        "%d/%m/%Y 9:30",
    ]
    formats += ["%Y-%m-%dT10:30:00.250+01:00", "%B %d %Y 4:05 PM"]
    expected = {day.strftime(fmt): day for day in days for fmt in formats}
    assert {
        text: day for text, (day, _) in collect_date_guesses(spark, expected).items()
    } == expected


def test_date_inference_reports_parse_method_and_rejects_invalid_dates(spark):
    august_first = datetime.date(2022, 8, 1)
    expected = {
        "Lundi 1er AOÛT 2022": (august_first, "day_first"),
        "Aug. 1st, 22": (august_first, "month_first"),
    }
    expected |= {
        "2022 août 1": (august_first, "year_first"),
        "1/8/22": (august_first, "listed"),
        None: (None, "absent"),
    }
    unparseable = ["férié", "?", "", "mars 2022", "31 avril 2022", "31/02/2022"]
    unparseable += ["1.2.3", "5 mars 2022 environ", "1.1.0000"]
    expected |= dict.fromkeys(unparseable, (None, "unreadable"))
    assert collect_date_guesses(spark, expected) == expected


def test_weekday_abbreviations_are_not_parsed_as_months(spark):
    expected = dict.fromkeys(
        ["mar. 5 avril 2022", "Tues 5 April 2022"],
        (datetime.date(2022, 4, 5), "day_first"),
    )
    expected |= dict.fromkeys(
        ["Thurs Mar 3 2022", "Mar 3 2022"], (datetime.date(2022, 3, 3), "month_first")
    )
    assert collect_date_guesses(spark, expected) == expected


def test_date_inference_preserves_known_formats_and_parses_additional_dates(
    spark, sample_dir
):
    normalized = set(to_tuples(ingestion.normalize_dates(spark, sample_dir)))
    inferred = set(
        to_tuples(ingestion.guess_free_form_dates(spark, sample_dir).drop("reading"))
    )
    assert len(inferred) == len(normalized)
    assert normalized - inferred and all(
        row[-1] is None for row in normalized - inferred
    )
