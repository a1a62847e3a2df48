"""Test the raw-file queries against a pure-Python reference implementation."""

import datetime
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from quotelab.queries import ingestion, jobs
from tests import by_hand
from tests.helpers import assert_same_rows, load, to_tuples


@pytest.fixture
def files(data_dir):
    return load(data_dir, "archive_files")


@pytest.fixture
def loose_files(data_dir):
    return load(data_dir, "loose_files")


def read_and_parse_lines(data_dir, layout):
    lines = [row for row in load(data_dir, f"{layout}_lines") if row["line"].strip()]
    return [
        (*row.values(), by_hand.parse_line(row["line"].strip(), layout))
        for row in lines
    ]


def test_route_archive_files(spark, data_dir, files):
    expected = [
        (path, *by_hand.classify_path(path))
        for path in by_hand.filter_visible_files(files)
    ]
    assert_same_rows(ingestion.route_archive_files(spark, data_dir), expected)


def test_scan_report_lines(spark, data_dir, files):
    expected = [
        (path, *numbered_line)
        for path, content in by_hand.filter_visible_files(files, (".txt",)).items()
        for numbered_line in enumerate(by_hand.split_report_lines(content), 1)
    ]
    assert_same_rows(ingestion.scan_report_lines(spark, data_dir), expected)


@pytest.mark.parametrize("layout", ["legacy", "revised"])
def test_ingest_text(spark, data_dir, layout):
    expected = [
        (path, line_no, *parsed)
        for path, line_no, _, parsed in read_and_parse_lines(data_dir, layout)
        if isinstance(parsed, tuple)
    ]
    assert len(expected) > 100
    assert_same_rows(
        getattr(ingestion, f"ingest_{layout}_text")(spark, data_dir), expected
    )


def test_quarantine_report_lines(spark, data_dir):
    parsed_lines = [
        (layout, *line)
        for layout in ("legacy", "revised")
        for line in read_and_parse_lines(data_dir, layout)
    ]
    expected = [line for line in parsed_lines if isinstance(line[-1], str)]
    assert {line[-1] for line in expected} == {
        "noise",
        "no_date",
        "bad_date",
        "bad_fields",
        "unpriced",
    }
    assert_same_rows(ingestion.quarantine_report_lines(spark, data_dir), expected)


def test_repair_shifted_measures(spark, data_dir):
    expected = [
        (path, line_no, *repaired, shifted[5])
        for path, line_no, line, shifted in read_and_parse_lines(data_dir, "legacy")
        if (repaired := by_hand.parse_line(line.strip(), "legacy", repair=True))
        != shifted
    ]
    assert expected
    assert_same_rows(ingestion.repair_shifted_measures(spark, data_dir), expected)


def test_sniff_dialects(spark, data_dir, files):
    parsed = {
        path: by_hand.read_delimited(content)
        for path, content in by_hand.filter_visible_files(files, (".csv",)).items()
    }
    expected = [
        (path, *file[:2], len(file[2])) if file else (path, None, None, None)
        for path, file in parsed.items()
    ]
    assert_same_rows(ingestion.sniff_dialects(spark, data_dir), expected)


def test_read_delimited_records(spark, data_dir, files):
    expected = [
        (path, *row)
        for path, _, records in by_hand.iter_delimited_files(files)
        for row in enumerate(records, 1)
    ]
    assert_same_rows(ingestion.read_delimited_records(spark, data_dir), expected)


def test_map_headers(spark, data_dir, files):
    expected = []
    for path, headers, _ in by_hand.iter_delimited_files(files):
        seen_targets = {None}
        for position, header in enumerate(headers, 1):
            target = by_hand.target(header)
            expected.append(
                (
                    path,
                    position,
                    by_hand.clean_header(header),
                    target,
                    target not in seen_targets,
                )
            )
            seen_targets.add(target)
    assert_same_rows(ingestion.map_headers(spark, data_dir), expected)


def test_ingest_delimited(spark, data_dir, files):
    assert_same_rows(
        ingestion.ingest_delimited(spark, data_dir),
        by_hand.iter_delimited_quotes(files),
    )


def test_delimited_date_losses(spark, data_dir, files):
    n_records = Counter(
        {path: len(records) for path, _, records in by_hand.iter_delimited_files(files)}
    )
    n_dropped = n_records - Counter(
        row[0] for row in by_hand.iter_delimited_quotes(files)
    )
    assert_same_rows(
        ingestion.delimited_date_losses(spark, data_dir), n_dropped.items()
    )


def test_ingest_manifest(spark, data_dir, files):
    counts = Counter(row[0] for row in by_hand.read_all_quotes(files))
    paths = sorted(by_hand.filter_visible_files(files))
    labels = {
        "delimited": "CSV",
        "revised": "TXT_2018_2021 (Year: {})",
        "legacy": "TXT_OLD (Year: {})",
    }
    expected = []
    for path, running_total in zip(paths, accumulate(counts[path] for path in paths)):
        name, year, file_format = by_hand.classify_path(path)
        failure_reason = None if counts[path] else "No data extracted"
        expected.append(
            (
                path,
                name,
                labels[file_format].format(year or "Unknown"),
                counts[path],
                failure_reason,
                running_total,
            )
        )
    assert_same_rows(ingestion.ingest_manifest(spark, data_dir), expected)


def test_file_overlap(spark, data_dir, files):
    quotes_by_path = defaultdict(set)
    for row in by_hand.read_all_quotes(files):
        quotes_by_path[row[0]].add(row[1:])
    expected = []
    for path, quotes in quotes_by_path.items():
        exclusive_quotes = quotes.difference(
            *(quotes_by_path[other] for other in quotes_by_path if other != path)
        )
        new_quotes = quotes.difference(
            *(quotes_by_path[other] for other in quotes_by_path if other < path)
        )
        expected.append(
            (
                path,
                len(quotes),
                len(quotes - exclusive_quotes),
                len(new_quotes),
                not new_quotes,
            )
        )
    assert_same_rows(ingestion.file_overlap(spark, data_dir), expected)


def test_stack_archive_unvalidated(spark, data_dir, files):
    assert_same_rows(
        jobs.stack_archive_unvalidated(spark, data_dir), by_hand.read_all_quotes(files)
    )


def test_consolidate_archive(spark, data_dir, files):
    assert_same_rows(
        jobs.consolidate_archive(spark, data_dir), by_hand.consolidate_quotes(files)
    )


def test_consolidation_report(spark, data_dir, files):
    raw_quotes = by_hand.read_all_quotes(files)
    paths = by_hand.filter_visible_files(files)
    n_text = len(by_hand.filter_visible_files(files, (".txt",)))
    n_processed = len({row[0] for row in raw_quotes})
    sessions, _, _, names, _, closes, _, _, shares, trades, _ = zip(
        *by_hand.consolidate_quotes(files)
    )
    expected = {
        "txt_files": n_text,
        "csv_files": len(paths) - n_text,
        "processed_files": n_processed,
        "failed_files": len(paths) - n_processed,
        "extracted_rows": len(raw_quotes),
        "final_rows": len(sessions),
        "first_seance": min(sessions),
        "last_seance": max(sessions),
        "trading_days": len(set(sessions)),
        "n_names": len(set(names)),
        "total_volume": sum(shares),
        "total_trades": sum(trades),
        "zero_closes": closes.count(0),
        "null_closes": closes.count(None),
    }
    [summary] = jobs.consolidation_report(spark, data_dir).collect()
    assert list(summary.asDict().items()) == list(expected.items())


def test_archive_to_yearly_stats(spark, data_dir, files):
    rows_by_year = defaultdict(list)
    for quote in by_hand.consolidate_quotes(files):
        rows_by_year[quote[0].year].append((quote[2] or "0.0", quote[5] or 0.0))
    expected = []
    for year, rows in rows_by_year.items():
        codes, closes = zip(*rows)
        std = np.std(closes, ddof=1) if len(closes) > 1 else None
        stats = (np.mean(closes), np.median(closes), std, min(closes), max(closes))
        rounded = (
            None if stat is None else round(round(float(stat) * 100, 7)) / 100
            for stat in stats
        )
        expected.append((year, len(rows), len(set(codes)), *rounded))
    assert_same_rows(jobs.archive_to_yearly_stats(spark, data_dir), expected)


def test_consolidate_new_files(spark, data_dir, files):
    cutoff = datetime.datetime(2020, 1, 1, tzinfo=datetime.UTC)
    first_batch = by_hand.complete_quotes(
        [file for file in files if file["modified_at"] < cutoff]
    )
    expected = [
        (*by_hand.trim_strings(quote), 1 if quote in first_batch else 2)
        for quote in by_hand.complete_quotes(files)
    ]
    result = to_tuples(jobs.consolidate_new_files(spark, data_dir))
    assert {row[-1] for row in result} == {1, 2}
    assert_same_rows(result, expected)


def test_detect_key_columns(spark, data_dir, loose_files):
    expected = {
        path: (None, None, "unreadable")
        for path in by_hand.filter_visible_files(loose_files)
    }
    for path, raw_headers, _ in by_hand.iter_delimited_files(
        loose_files, (".csv", ".txt")
    ):
        headers = [header.strip().upper() for header in raw_headers]
        key_columns = [
            None if index is None else headers[index]
            for index in by_hand.find_key_indexes(headers)
        ]
        expected[path] = (
            *key_columns,
            "missing_columns" if None in key_columns else "ok",
        )
    assert_same_rows(
        ingestion.detect_key_columns(spark, data_dir),
        [(path, *row) for path, row in expected.items()],
    )


def test_merge_loose_files(spark, data_dir, loose_files):
    expected = []
    for path, headers, records, sessions in by_hand.iter_mergeable_files(loose_files):
        key_indexes = by_hand.find_key_indexes(headers)
        for row_no, (cells, session) in enumerate(zip(records, sessions), 1):
            extra_fields = [
                f"{headers[i]}={cell}"
                for i, cell in enumerate(cells)
                if i not in key_indexes and cell is not None
            ]
            year = session and session.year
            expected.append(
                (
                    path,
                    row_no,
                    session,
                    cells[key_indexes[0]],
                    cells[key_indexes[1]],
                    year,
                    sorted(extra_fields),
                )
            )
    assert_same_rows(jobs.merge_loose_files(spark, data_dir), expected)


def test_loose_column_coverage(spark, data_dir, loose_files):
    n_files = Counter()
    n_records = Counter()
    non_null_sessions = defaultdict(list)
    for _, headers, records, sessions in by_hand.iter_mergeable_files(loose_files):
        for header in set(headers):
            n_files[header] += 1
            n_records[header] += len(records)
            column_index = headers.index(header)
            non_null_sessions[header] += [
                session
                for cells, session in zip(records, sessions)
                if cells[column_index] is not None
            ]
    expected = []
    for header, sessions in non_null_sessions.items():
        years = [session.year for session in sessions if session]
        year_range = min(years, default=None), max(years, default=None)
        expected.append(
            (header, n_files[header], n_records[header], len(sessions), *year_range)
        )
    assert_same_rows(ingestion.loose_column_coverage(spark, data_dir), expected)


def test_explain_failed_files(spark, data_dir, files):
    def classify_failure(path, content):
        if not content:
            return ("unreadable", None) if content is None else ("empty", 0)
        if path.endswith(".txt"):
            n_rejected = sum(
                bool(re.match(r"\d\d?/\d\d?/\d\d", line, re.ASCII))
                for line in by_hand.split_report_lines(content)
            )
            return "all_lines_rejected" if n_rejected else "no_data_lines", n_rejected
        if not (parsed := by_hand.read_delimited(content)):
            return "no_dialect", 0
        headers, records = parsed[2:]
        date_failure = (
            "no_readable_date"
            if "seance" in map(by_hand.target, headers)
            else "no_date_column"
        )
        return date_failure if records else "no_records", len(records)

    failed_paths = by_hand.filter_visible_files(files).keys() - {
        row[0] for row in by_hand.read_all_quotes(files)
    }
    failed_files = [
        (file["path"], file["content"])
        for file in files
        if file["path"] in failed_paths
    ]
    expected = [
        (
            path,
            by_hand.classify_path(path)[2],
            *classify_failure(path, content),
            content is None,
        )
        for path, content in failed_files
    ]
    result = to_tuples(ingestion.explain_failed_files(spark, data_dir))
    assert_same_rows([(*row[:-1], bool(row[-1])) for row in result], expected)


def test_restate_archive(spark, data_dir, files, monkeypatch):
    def transcode_to_utf8(file):
        content = file["content"] or b""
        is_latin1 = (
            file["path"].endswith(".txt")
            and content.decode(errors="ignore").encode() != content
        )
        return file | {
            "content": content.decode("latin-1").encode() if is_latin1 else content
        }

    def parse_with_decimal_commas(cells, in_report, parse_measures=by_hand.measures):
        return parse_measures(
            cells if in_report else [cell and cell.replace(",", ".") for cell in cells],
            in_report,
        )

    before = Counter(by_hand.consolidate_quotes(files))
    monkeypatch.setattr(by_hand, "PIVOT", "49")
    monkeypatch.setattr(by_hand, "measures", parse_with_decimal_commas)
    after = Counter(by_hand.consolidate_quotes(list(map(transcode_to_utf8, files))))
    assert before != after
    expected = [(*quote, before[quote], after[quote]) for quote in before | after]
    assert_same_rows(jobs.restate_archive(spark, data_dir), expected)
