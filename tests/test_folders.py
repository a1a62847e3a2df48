"""Test that reading a directory tree matches reading the same files from a table, at any split size."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from quotelab import schema
from quotelab.operators.archive import extract_quotes, classify_files
from quotelab.operators.delimited_files import read_records, sniff_dialects
from quotelab.operators.failures import (
    READ_ERROR_MESSAGE,
    TRANSIENT_READ_ERROR_MESSAGE,
    diagnose_failures,
)
from quotelab.operators.text_reports import report_quotes, scan_lines
from quotelab.sources import file_sets, large_files
from quotelab.sources.conventions import IngestConfig
from quotelab.sources.file_sets import FolderFiles, PackedFiles
from quotelab.sources.filesystem import Folder
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    make_df,
    load,
    settings,
    to_tuples,
    write_tree,
)


@pytest.fixture(scope="module")
def files(awkward_dir):
    return load(awkward_dir, "archive_files")


@pytest.fixture(scope="module")
def root(tmp_path_factory, files):
    # The year, spaces and brackets in the root path must not affect the results.
    folder = tmp_path_factory.mktemp("tree") / "archive 2019 [a+b]"
    return write_tree(folder, {file["path"]: file["content"] for file in files})


@pytest.fixture
def split_everything(spark, monkeypatch):
    monkeypatch.setattr(file_sets, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(large_files, "BLOCK_LINES", 8)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


@pytest.fixture(params=["whole", "in splits"])
def either_reader(request):
    if request.param == "in splits":
        request.getfixturevalue("split_everything")


def test_listing_preserves_literal_paths_and_includes_empty_files(spark, root, files):
    expected = [
        (path, *by_hand.classify_path(path))
        for path in by_hand.filter_visible_files(files)
    ]
    assert_same_rows(classify_files(FolderFiles(spark, root).listing()), expected)


def test_quotes_extracted_from_folder_match_reference(spark, root, files):
    assert_same_rows(
        extract_quotes(FolderFiles(spark, root)), by_hand.read_all_quotes(files)
    )


@pytest.mark.parametrize(
    "read", [scan_lines, report_quotes, sniff_dialects, read_records]
)
def test_split_reads_match_whole_file_reads(spark, root, files, split_everything, read):
    packed_files = PackedFiles(make_df(spark, files, schema.PACKED_FILE_SCHEMA))
    assert_same_rows(read(FolderFiles(spark, root)), read(packed_files))


def test_multiline_records_are_preserved_across_splits(
    spark, tmp_path, split_everything
):
    rng = random.Random(3)
    fragments = ["x", "é", "\n", "\r\n", '"', ";", "y" * 400]
    records = [
        [str(i), "a" + "".join(rng.choices(fragments, k=6)), "b\nc"] for i in range(150)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(
        [["no", "long\nheader", "note"], *records]
    )
    # Only the very last byte shows that the second file is not UTF-8.
    latin1_content = b"no;note\n" + b"1;plain\n" * 300 + b"2;caf\xe9"
    root = write_tree(
        tmp_path,
        {
            "big.csv": b"\n" * 900 + buffer.getvalue().encode(),
            "latin.csv": latin1_content,
        },
    )

    expected = [("big.csv", *row) for row in enumerate(records, 1)]
    expected += [
        ("latin.csv", *row)
        for row in enumerate([["1", "plain"]] * 300 + [["2", "café"]], 1)
    ]
    assert_same_rows(read_records(FolderFiles(spark, root)), expected)


def test_unbalanced_quotes_do_not_drop_records(spark, tmp_path, either_reader):
    # The malformed quoting is synthetic test data.
    names = ['DISK 5"', *["PLAIN"] * 40, '"NEVER CLOSED', *["PLAIN"] * 200]
    root = write_tree(
        tmp_path,
        {"a.csv": "".join(f"1;{name}\n" for name in ["name", *names]).encode()},
    )
    expected = [
        ("a.csv", record_no, ["1", name]) for record_no, name in enumerate(names, 1)
    ]
    assert_same_rows(read_records(FolderFiles(spark, root)), expected)


def test_reads_quoted_fields_spanning_blocks_and_cr_line_endings(
    spark, tmp_path, either_reader
):
    long_field = "one;two\n" * 300 + 'said ""so""\r' + "more\n" * 300
    contents = {
        "long.csv": f'a;b\n1;"{long_field}"\n2;x\n',
        "cr.csv": "a;b\r" + '1;"x\ny\rz"\r' * 200 + "2;end",
    }
    root = write_tree(
        tmp_path, {path: text.encode() for path, text in contents.items()}
    )
    expected = [
        ("long.csv", 1, ["1", long_field.replace('""', '"')]),
        ("long.csv", 2, ["2", "x"]),
    ]
    expected += [
        ("cr.csv", *row)
        for row in enumerate([["1", "x\ny\rz"]] * 200 + [["2", "end"]], 1)
    ]
    assert_same_rows(read_records(FolderFiles(spark, root)), expected)


def test_large_file_with_cr_line_endings_is_read_in_chunks(
    spark, tmp_path, split_everything
):
    root = write_tree(tmp_path, {"cr.csv": b"a;b\r" + b"1;2\r" * 1000})
    chunks_df = FolderFiles(spark, root).delimited_pieces(["csv"])
    assert chunks_df.agg(F.max(size("records"))).first()[0] <= large_files.BLOCK_LINES


def test_text_reports_preserve_bom_and_use_configured_encoding(
    spark, tmp_path, either_reader
):
    padding = b"\n" * 2000
    contents = {"mark.txt": b"\xef\xbb\xbfone" + padding + b"two"}
    contents |= {"at 10:30.txt": b"\xc3\xa9\n\xe9" + padding + b"\xc9T\xc9"}
    files = FolderFiles(spark, write_tree(tmp_path, contents))
    bom_rows = [
        ("mark.txt", 1, "\N{ZERO WIDTH NO-BREAK SPACE}one"),
        ("mark.txt", 2, "two"),
    ]
    for config, lines in (
        (IngestConfig(), ["é", "T"]),
        (IngestConfig("ISO-8859-1"), ["Ã©", "é", "ÉTÉ"]),
    ):
        expected = bom_rows + [("at 10:30.txt", *line) for line in enumerate(lines, 1)]
        assert_same_rows(scan_lines(files.read_by(config)), expected)


def test_file_failing_mid_read_yields_no_rows_and_is_reported(
    spark, tmp_path, either_reader
):
    line = "05/01/2010 11 001 ALPHA 7,8 7,9 7,7 8,0 120 4 948,0\n"
    root = write_tree(
        tmp_path,
        {
            "good.txt": line.encode() * 3,
            "title.txt": b"only a title\n" * 20,
            "empty.csv": b"",
        },
    )
    # Deliberately corrupt both files after Hadoop has written their checksums.
    for name, text in {
        "bad.txt": line * 1000,
        "bad.csv": "date;code\n" + "1/1/2020;001\n" * 4000,
    }.items():
        Folder(spark, root).write_text(name, text)
        (tmp_path / name).write_text(text[:-5] + "9999\n")
    files = FolderFiles(spark, root)
    quotes_df = extract_quotes(files).select("path").checkpoint()
    assert to_tuples(quotes_df) == [("good.txt",)] * 3
    expected = [
        ("bad.txt", "legacy", "unreadable", None, READ_ERROR_MESSAGE),
        ("bad.csv", "delimited", "unreadable", None, READ_ERROR_MESSAGE),
        ("empty.csv", "delimited", "empty", 0, None),
        ("title.txt", "legacy", "no_data_lines", 0, None),
        ("good.txt", "legacy", "unreadable", None, TRANSIENT_READ_ERROR_MESSAGE),
    ]
    assert_same_rows(diagnose_failures(files, quotes_df.limit(0)), expected)


def test_whitespace_after_closing_quote_is_kept_in_field(spark, tmp_path):
    root = write_tree(tmp_path, {"a.csv": b'a;b\n"X; ""Y"""  ;2\n'})
    assert to_tuples(read_records(FolderFiles(spark, root))) == [
        ("a.csv", 1, ['X; "Y"  ', "2"])
    ]


def test_file_deleted_after_listing_is_skipped(spark, tmp_path):
    root = write_tree(tmp_path, {"a.txt": b"one", "b.txt": b"two"})
    files = FolderFiles(spark, root)
    (tmp_path / "a.txt").unlink()
    assert to_tuples(scan_lines(files)) == [("b.txt", 1, "two")]
    assert files.listing().count() == 2


def test_already_ingested_files_are_not_read(spark, tmp_path):
    root = write_tree(tmp_path, {"old.txt": b"old", "x/new [1].txt": b"new"})
    [new_files] = FolderFiles(spark, root).without(
        make_df(spark, [{"path": "old.txt"}], schema.PACKED_FILE_SCHEMA)
    )
    lines_df = scan_lines(new_files)
    assert to_tuples(lines_df) == [("x/new [1].txt", 1, "new")]
    assert len(lines_df.inputFiles()) == 1


def test_new_files_are_passed_to_spark_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_sets, "FILES_PER_PORTION", 2)
    names = [f"[{i}] 1:2.txt" for i in range(5)]
    files = FolderFiles(spark, write_tree(tmp_path, dict.fromkeys(names, b"x")))
    batches = [
        to_tuples(scan_lines(batch))
        for batch in files.without(make_df(spark, [], schema.PACKED_FILE_SCHEMA))
    ]
    assert list(map(len, batches)) == [2, 2, 1]
    assert_same_rows(sum(batches, []), [(name, 1, "x") for name in names])


def test_raises_when_folder_is_missing_or_has_no_quote_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        FolderFiles(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="No .txt or .csv file"):
        FolderFiles(
            spark, write_tree(tmp_path, {"A.TXT": b"x", "notes.md": b"x"})
        ).require_files()
