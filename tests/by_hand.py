"""Plain-Python reference implementation of the raw file parsing rules, one file and one token at a time."""

import csv
import datetime
import io
import math
import re
from collections.abc import Iterator
from itertools import takewhile

from quotelab.schema import COUNT_COLUMNS, MEASURE_COLUMNS, QUOTE_COLUMNS

NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}
PIVOT = "25"

# Keywords that map a header to a column, in order of precedence. The "code" column has its own matching rule.
HEADER_KEYWORDS = {
    "seance": "seance date session",
    "groupe": "group grp",
    "code": "",
    "valeur": "valeur lib societe company name",
    "ouverture": "ouverture open",
    "cloture": "cloture close closing fermeture",
    "plus_bas": "plus_bas min low",
    "plus_haut": "plus_haut max high",
    "quantite_negociee": "quantite volume qty negociee",
    "nb_transaction": "trans nb_tran count",
    "capitaux": "capitaux capital montant amount value",
}

# Accepted date formats in order of precedence, as (regex, field order) pairs.
DATE_FORMATS = [
    (r"(\d\d?)/(\d\d?)/(\d{4}|\d\d)", "dmy"),
    (r"(\d{4})-(\d\d?)-(\d\d?)", "ymd"),
    (r"(\d\d?)-(\d\d?)-(\d{4}|\d\d)", "dmy"),
    (r"(\d\d?)/(\d\d?)/(\d{4}|\d\d)", "mdy"),
    (r"(\d{4})/(\d\d?)/(\d\d?)", "ymd"),
    (r"(\d{4})(\d\d)(\d\d)", "ymd"),
    (r"(\d{4})-(\d\d)-(\d\d)[ T](\d\d):(\d\d):(\d\d)", "ymdHMS"),
]


def full_year(digits: str) -> int:
    return int(
        digits if len(digits) == 4 else ("20" if digits <= PIVOT else "19") + digits
    )


def parse_datetime(text: str | None) -> datetime.datetime | None:
    for pattern, field_order in DATE_FORMATS:
        if match := re.fullmatch(pattern, (text or "").strip(), re.ASCII):
            fields = dict(zip(field_order, match.groups()))
            try:
                return datetime.datetime(
                    full_year(fields["y"]),
                    *(int(fields.get(key, 0)) for key in "mdHMS"),
                )
            except ValueError:
                pass
    return None


def measures(cells: list[str | None], in_report: bool) -> list:
    values = []
    for name, cell in zip(MEASURE_COLUMNS, cells):
        if in_report:
            cell = re.sub(r"^0([.,]000)?$", "", cell).replace(",", ".")
        text = (cell or "").strip()
        number = (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
            else math.nan
        )
        if name in COUNT_COLUMNS:
            values.append(int(number) if -(2**63) <= number < 2**63 else 0)
        else:
            values.append(number if math.isfinite(number) else None)
    return values


def filter_visible_files(
    files: list[dict], extensions: tuple[str, ...] = (".txt", ".csv")
) -> dict[str, bytes]:
    return {
        file["path"]: file["content"] or b""
        for file in files
        if file["path"].endswith(extensions)
        and not any(part[0] in "._" for part in file["path"].split("/"))
    }


def classify_path(path: str) -> tuple[str, int | None, str]:
    name = path.split("/")[-1]
    short_years = [digits for digits in re.findall("[0-9]+", name) if len(digits) == 2]
    year = max(
        map(full_year, re.findall("20[0-9][0-9]", path) or short_years[:1]),
        default=None,
    )
    return (
        name,
        year,
        (
            "delimited"
            if path.endswith(".csv")
            else "revised" if year in range(2018, 2022) else "legacy"
        ),
    )


def split_report_lines(content: bytes) -> list[str]:
    return list(
        filter(
            None, map(str.strip, re.split("[\r\n]", content.decode(errors="ignore")))
        )
    )


def is_plain_number(token: str) -> bool:
    return bool(re.fullmatch("[0-9]+([.,][0-9]+)?", token))


def is_noise(line: str, layout: str) -> bool:
    if layout == "legacy":
        return bool(re.search("SEANCE|GROUPE|<HR>|-{6}", line.upper()))
    return bool(re.search("^(SEANCE|Erreur|-{6})|GROUPE CODE|<[Hh][Rr]>", line)) or set(
        line
    ) <= set("- ")


def parse_line(line: str, layout: str, repair: bool = False) -> tuple | str:
    """Parse a trimmed line into a quote tuple, or return the rejection reason."""
    is_revised = layout == "revised"
    date_match = re.match(
        r"\d\d?/\d\d?/\d\d" + (r"\d?\d?" if is_revised else r"(\d\d)?"), line, re.ASCII
    )
    if is_noise(line, layout):
        return "noise"
    if not date_match or not parse_datetime(date_match[0]):
        return "bad_date" if date_match else "no_date"

    def is_name_token(token: str) -> bool:
        return not is_plain_number(token) or (
            is_revised and token.isdigit() and len(token) > 6
        )

    tokens = line[date_match.end() :].split()
    measures_start = 2 + len(list(takewhile(is_name_token, tokens[2:])))
    if len(tokens) < max(measures_start + 7, 10) or (
        is_revised and measures_start == 2
    ):
        return "bad_fields"
    if repair:
        measures_start += max(
            len(list(takewhile(is_plain_number, tokens[measures_start:]))) - 7, 0
        )
    values = measures(tokens[measures_start:], in_report=True)
    if is_revised and not any(values[:4]):
        return "unpriced"
    return (
        parse_datetime(date_match[0]).date(),
        *tokens[:2],
        " ".join(tokens[2:measures_start]),
        *values,
    )


def read_delimited(
    content: bytes,
) -> tuple[str, str, list[str], list[list[str | None]]] | None:
    """Return the encoding, delimiter, headers and records of a file. Assumes well-formed quoting."""
    encoding = (
        "UTF-8" if content.decode(errors="ignore").encode() == content else "ISO-8859-1"
    )
    lines, in_quotes = [""], False
    for character in content.removeprefix(b"\xef\xbb\xbf").decode(encoding):
        in_quotes ^= character == '"'
        if character in "\r\n" and not in_quotes:
            lines.append("")
        else:
            lines[-1] += character
    lines = [line for line in lines if line.strip(" ")] or [""]
    delimiter = next(
        (
            candidate
            for candidate in ";,\t"
            if candidate in "".join(lines[0].split('"')[::2])
        ),
        None,
    )
    if not delimiter:
        return None
    headers, *records = (
        next(csv.reader(io.StringIO(line, newline=""), delimiter=delimiter))
        for line in lines
    )
    padded = [(record + [""] * len(headers))[: len(headers)] for record in records]
    return (
        encoding,
        delimiter,
        headers,
        [[None if cell in NULL_TOKENS else cell for cell in row] for row in padded],
    )


def iter_delimited_files(
    files: list[dict], extensions: tuple[str, ...] = (".csv",)
) -> Iterator[tuple[str, list, list]]:
    for path, content in filter_visible_files(files, extensions).items():
        if parsed := read_delimited(content):
            yield path, *parsed[2:]


def clean_header(header: str) -> str:
    return header.lower().replace("\xa0", " ").strip()


def target(header: str) -> str | None:
    text = clean_header(header)
    is_code = text in ("code", "symbol") or (
        "code" in text and ("val" in text or "isin" in text)
    )
    matches = {
        name: any(word in text for word in keywords.split())
        for name, keywords in HEADER_KEYWORDS.items()
    } | {"code": is_code}
    return next((name for name in HEADER_KEYWORDS if matches[name]), None)


def iter_delimited_quotes(files: list[dict]) -> Iterator[tuple]:
    for path, headers, records in iter_delimited_files(files):
        target_columns = [target(header) for header in headers]
        for row_no, record in enumerate(records, 1):
            cells = [
                record[target_columns.index(name)] if name in target_columns else None
                for name in QUOTE_COLUMNS
            ]
            if session := parse_datetime(cells[0]):
                yield path, row_no, session.date(), *cells[1:4], *measures(
                    cells[4:], in_report=False
                )


def read_all_quotes(files: list[dict]) -> list[tuple]:
    """Return every quote in an archive, prefixed with its source path."""
    rows = [(path, *quote) for path, _, *quote in iter_delimited_quotes(files)]
    for path, content in filter_visible_files(files, (".txt",)).items():
        parsed_lines = (
            parse_line(line, classify_path(path)[2])
            for line in split_report_lines(content)
        )
        rows += [(path, *quote) for quote in parsed_lines if isinstance(quote, tuple)]
    return rows


def complete_quotes(files: list[dict]) -> set[tuple]:
    return {row[1:] for row in read_all_quotes(files) if None not in row[3:5]}


def trim_strings(quote: tuple) -> tuple:
    return tuple(value.strip() if isinstance(value, str) else value for value in quote)


def consolidate_quotes(files: list[dict]) -> list[tuple]:
    return [trim_strings(quote) for quote in complete_quotes(files)]


def find_key_indexes(headers: list[str]) -> tuple[int | None, int | None]:
    def find_first_match(pattern: str) -> int | None:
        return next(
            (
                index
                for index, header in enumerate(headers)
                if re.search(pattern, header)
            ),
            None,
        )

    return find_first_match("DATE|SEANCE"), find_first_match("VALEUR")


def iter_mergeable_files(
    files: list[dict],
) -> Iterator[tuple[str, list[str], list[list], list]]:
    """Yield the path, upper-cased headers, records and dates of each mergeable file.

    Missing dates are forward-filled, and leading ones are back-filled from the first valid date.
    """
    for path, raw_headers, records in iter_delimited_files(files, (".csv", ".txt")):
        headers = [header.strip().upper() for header in raw_headers]
        date_index, name_index = find_key_indexes(headers)
        if None not in (date_index, name_index):
            parsed_dates = [parse_datetime(record[date_index]) for record in records]
            fill_date = next(filter(None, parsed_dates), None)
            yield path, headers, records, [
                fill_date := value or fill_date for value in parsed_dates
            ]
