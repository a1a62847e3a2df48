"""Generators for small test tables in which nearly every row is an edge case.

All data is synthetic, including the corrupted text and malformed files.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from quotelab.schema import AMOUNT_COLUMNS, COUNT_COLUMNS, MEASURE_COLUMNS
from quotelab.sources.tables import TABLE_SCHEMAS
from tests.helpers import make_arrow_table

CODES = [
    None,
    "",
    " ",
    "0.0",
    "A",
    "a",
    " A",
    "A\xa0",
    "007",
    "7",
    *"BCDEFGHé\U0001f600\N{FULLWIDTH TILDE}",
]
NAMES = [
    None,
    "",
    "\t",
    "ALPHA",
    "ALPHA ",
    "alpha",
    'A "B", C',
    "X\r\nY",
    "X\rY",
    "X\nY",
    "\\",
    "#",
    "N/A",
    "é" * 40,
]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    0.005,
    0.015,
    1.0,
    1.0,
    2.5,
    2.675,
    1e-7,
    12345678.9,
]
DATE_TEXTS = [
    *"5/3/2020 05/03/20 1/1/25 1/1/26 29/02/2020 29/02/2021 12/31/2020 2/29/00 13/13/2020 0/1/2020 1/0/2020".split(),
    *"1/1/0000 1/1/0001 10/10/1582 31/12/9999 1/1/202 001/1/2020 2020-3-5 5-3-2020 5-3-99 12-31-2020 5/3-2020".split(),
    *"2020/3/5 20201231 20201331 2020123 2020-12-31T23:59:59 2020-12-31T24:00:00 2020-1-31T10:00:00 5.3.2020".split(),
    *[
        None,
        None,
        "",
        " ",
        "junk",
        " 5/3/2021",
        "5/3/2021\n",
        "\xa05/3/2021\t",
        "2020-12-31 10:30:00",
        "٥/٣/٢٠٢٠",
    ],
]
NUMBER_TEXTS = [
    *"0 0.000 0,000 0.00 0,0 7,810 7.81 -12.9 +4.25 .5 5. 1e3 1,5E-2 1e999 1,234.5 1_000 3d 2f 0x10 inf NaN".split(),
    *"N/A NA null None . - 1e 9223372036854775807 -9223372036854775808 9.3e18 1234567 123456 21 ١٢".split(),
]
PADDED_NUMBERS = [None, "", " ", " 0", "0 ", "\xa01.5\t", "1 000", "1.5\n"]
HEADERS = [
    *"date SEANCE Séance Session grp code Symbol CODE_VALEUR valeur VALEUR Libellé Open Close Clôture Nominal".split(),
    *[
        "High",
        "Qty",
        "Trade Count",
        "Montant",
        "Note",
        "note",
        " code\xa0",
        "isin code",
        "",
        "a;b,c",
        "DATE_VALEUR",
    ],
]
PATH_STEMS = [
    *[
        "2010/a",
        "2019/b",
        "c_19",
        "d_99",
        "e 2015",
        "f%202015",
        "2008_2024/g_2019",
        "h+2021",
        "12/i",
        "j_123",
    ],
    *["k_202018", "l[2018]", "_hidden/m", "x/.n", "é/o_2020", "p=1/q_2018"],
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    quotes = [_random_quote(rng) for _ in range(700)]
    # Add a single-row year, a constant-price year, and skew: one duplicated quote makes up a third of the table.
    quotes += [
        _random_quote(rng) | {"seance": datetime.date(year, 6, 1), "cloture": 4.2}
        for year in (1981, 1999, 1999)
    ]
    quotes += (
        rng.choices(quotes[:700], k=60)
        + [quotes[0] | {"code": "A", "seance": datetime.date(2021, 1, 1)}] * 380
    )
    return {
        "daily_quotes": quotes,
        "combined_rows": [
            _random_quote(rng) | {"seance": rng.choice(DATE_TEXTS)} for _ in range(400)
        ],
        "quote_feed": _random_feed(rng, quotes),
        "export_rows": _random_export_rows(rng),
        "legacy_lines": _random_report_lines(rng),
        "revised_lines": _random_report_lines(rng),
        "archive_files": _files(rng, reports=True),
        "loose_files": _files(rng, reports=False),
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_quote(rng: random.Random) -> dict:
    session_date = datetime.date(
        rng.choice([2018, 2020, 2021, 2022]),
        rng.choice([1, 2, 12]),
        rng.choice([1, 2, 9, 28]),
    )
    return {
        "seance": session_date if rng.random() < 0.9 else None,
        "groupe": rng.choice([None, "", "11", " 11", "09"]),
        "code": rng.choice(CODES),
        "valeur": rng.choice(NAMES),
        **{
            name: rng.choice([rng.choice(NUMBERS), round(rng.lognormvariate(2, 1), 3)])
            for name in AMOUNT_COLUMNS
        },
        **{name: rng.choice([0, 0, 1, 250, -4]) for name in COUNT_COLUMNS},
    }


def _random_feed(rng: random.Random, quotes: list[dict]) -> list[dict]:
    start = datetime.datetime(2022, 1, 1, 22, tzinfo=datetime.UTC)
    deliveries = [
        rng.choice([_random_quote(rng), rng.choice(quotes)])
        | {
            "delivery_id": delivery_id,
            "received_at": start
            + datetime.timedelta(hours=rng.choice([0, 1, 2, 3, 9000])),
        }
        for delivery_id in rng.sample(range(-50, 5000), 500)
    ]
    return deliveries + rng.choices(deliveries, k=80)


def _random_export_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "path": path,
            "row_no": row_no,
            "seance": rng.choice(DATE_TEXTS) if rng.random() < dated_fraction else None,
            **{
                name: rng.choice(NUMBER_TEXTS + PADDED_NUMBERS)
                for name in MEASURE_COLUMNS
            },
        }
        for path, dated_fraction in [
            ("dense.csv", 1),
            ("sparse.csv", 0.03),
            ("undated.csv", 0),
        ]
        for row_no in rng.sample(range(1, 60_000), 300)
    ]


def _random_report_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(
            [
                "",
                " \xa0",
                "SEANCE GROUPE CODE",
                " - - -",
                "------ x",
                "<hr>",
                " Erreur 5",
                "Relevé",
            ]
        )
    date = rng.choice(
        ["04/01/2010", "5/1/19", "12/31/2019"] * 4
        + ["31/02/2010", "1/1/201", "1/1/20199", "1/1/2"]
    )
    name = rng.choice(
        [
            "ALPHA",
            "SOCIÉTÉ B",
            "FONDS 21",
            "FONDS 1234567",
            "",
            "21",
            "A 2 B",
            "groupe X",
            "GROUPE CODE",
            "a<Hr>",
        ]
        + ["ALPHA\xa0\xa0BANK", "\N{REPLACEMENT CHARACTER}", "FONDS 2,5 30"]
    )
    numbers = rng.choice(
        [
            NUMBER_TEXTS,
            ["0", "0.00", "0,000"],
            ["1.5", "2,25", "30"],
            ["1.5", "2,25", "30"],
        ]
    )
    tokens = [
        date,
        "11",
        "007",
        name,
        *rng.choices(numbers, k=rng.choice([3, 6, 7, 7, 7, 7, 8])),
    ]
    tokens += rng.choice([[], [], ["H"], ["H", "4"]])
    return rng.choice(["", " ", "\xa0"]) + "".join(
        token + rng.choice([" ", "\t", "  \xa0"]) for token in tokens
    )


def _random_report_lines(rng: random.Random) -> list[dict]:
    lines = [
        _random_report_line(rng).replace("\t", rng.choice("\t\t\n")) for _ in range(900)
    ]
    return [
        {"path": f"{line_no % 3}.txt", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def _random_delimited_lines(rng: random.Random) -> list[str]:
    separator = rng.choice(";,\t")

    def format_record(fields: list[str | None]) -> str:
        values = [field or "" for field in fields]
        return separator.join(
            (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set('"\r\n' + separator) or rng.random() < 0.1
                else value
            )
            for value in values
        )

    headers = rng.choices(HEADERS, k=rng.choice([0, 1, 4, 9])) + rng.choice(
        [["date", "Valeur", "code"]] * 3 + [[]]
    )
    rng.shuffle(headers)
    header_line = separator.join(
        f'"{name}"' if ";" in name or rng.random() < 0.2 else name for name in headers
    )
    lines = [*rng.choice([[], [], ["", "  "]]), header_line]
    for _ in range(rng.choice([0, 5, 40])):
        fields = [
            rng.choice(DATE_TEXTS if "date" in name.lower() else NAMES + NUMBER_TEXTS)
            for name in headers
        ]
        malformed_lines = [
            format_record(fields[:2]),
            format_record(fields * 2),
            "",
            "  ",
            separator,
            header_line,
        ]
        lines.append(rng.choice([format_record(fields)] * 8 + malformed_lines))
    return lines


def _files(rng: random.Random, reports: bool) -> list[dict]:
    files = []
    for stem in PATH_STEMS:
        for suffix in [".txt", ".csv", "x.csv", "y.csv", ".TXT", ".csv.bak"]:
            is_report = reports and suffix == ".txt"
            lines = (
                [_random_report_line(rng) for _ in range(30)]
                if is_report
                else _random_delimited_lines(rng)
            )
            newline = rng.choice(["\n", "\r\n", "\r"])
            text = newline.join(lines) + rng.choice(["", newline])
            content = text.encode(rng.choice(["utf-8", "latin-1"]), "replace")
            bom_content = content if is_report else b"\xef\xbb\xbf" + content
            content = rng.choice(
                [content] * 8
                + [bom_content, bom_content, content + b"\xe2\x82", b"", None]
            )
            modified_at = datetime.datetime(
                rng.choice([2019, 2020]), 1, 1, tzinfo=datetime.UTC
            )
            files.append(
                {"path": stem + suffix, "modified_at": modified_at, "content": content}
            )
    copy_modified_at = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    return files + [
        file | {"path": "copy/" + file["path"], "modified_at": copy_modified_at}
        for file in rng.sample(files, 25)
    ]
