"""Test batch job outputs, error handling, and rerun and restart behaviour."""

import csv
import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quotelab import schema
from quotelab.cli import main
from quotelab.operators.loose_files import parse_files
from quotelab.plans.analysis import analyse_overall, analyse_years
from quotelab.plans.history import QuoteHistory
from quotelab.plans.incremental import IncrementalConsolidation
from quotelab.plans.loose_merge import merge_loose
from quotelab.sources.csv_exports import export_quotes, read_consolidated_csv
from quotelab.sources.file_sets import FolderFiles, PackedFiles
from quotelab.sources.revisable import RevisableTable
from quotelab.sources.tables import read_by_year, read_table, write_by_year
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_quote,
    settings,
    stop_at_publication,
    to_tuples,
    write_tree,
)

ARCHIVE = {
    "2010/old.txt": b"SEANCE GROUPE CODE\n05/01/2010 11 001 ALPHA BANK 7,8 7,9 7,7 8,0 120 4 948,0\n"
    * 2,
    "new_19.txt": b"2/1/19 11 002 GROUPE BETA 0.000 5.5 0 0 0 0 0 H\n",
    "2022.csv": b"Date;Code;Name;Close\n3/2/2022;003;GAMMA ;1,5\njunk;003;GAMMA;2\n4/2/2022;;GAMMA;2\n",
    "empty.txt": b"",
}


def current(output_dir: Path) -> Path:
    return max(output_dir.glob("edition-*/_COMPLETE")).parent


def read_csv_rows(output_dir: Path, name: str) -> list[list[str]]:
    """Return the header followed by the rows of all part files, in filename order."""
    parts = []
    for part_file in sorted(current(output_dir).glob(f"{name}/part-*")):
        with part_file.open(newline="", encoding="utf-8") as f:
            parts.append(list(csv.reader(f)))
    assert len({tuple(part[0]) for part in parts}) == 1
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def read_report(output_dir: Path, name: str) -> list[tuple]:
    return to_tuples(pq.read_table(current(output_dir) / "reports" / name))


def make_delivery(delivery_id: int, hour: int, **fields) -> dict:
    received_at = datetime.datetime(2022, 2, 1, hour, tzinfo=datetime.UTC)
    return make_quote(**fields) | {
        "delivery_id": delivery_id,
        "received_at": received_at,
    }


def test_consolidation_writes_csv_and_reports_and_rerun_replaces_them(spark, tmp_path):
    root = write_tree(tmp_path / "in", ARCHIVE)
    output_dir = tmp_path / "out"
    write_tree(output_dir, {"notes.md": b"not the job's own file"})

    assert main(["consolidate", root, str(output_dir)]) == 0
    assert read_csv_rows(output_dir, "quotes_csv") == [
        [name.upper() for name in schema.QUOTE_COLUMNS],
        [
            "05/01/2010",
            "11",
            "001",
            "ALPHA BANK",
            "7.8",
            "7.9",
            "7.7",
            "8.0",
            "120",
            "4",
            "948.0",
        ],
        ["02/01/2019", "11", "002", "GROUPE BETA", "", "5.5", "", "", "0", "0", ""],
        ["03/02/2022", "", "003", "GAMMA", "", "", "", "", "0", "0", ""],
    ]
    assert sorted(read_report(output_dir, "manifest")) == [
        ("2010/old.txt", "old.txt", "TXT_OLD (Year: 2010)", 2, None, 2),
        ("2022.csv", "2022.csv", "CSV", 2, None, 4),
        (
            "empty.txt",
            "empty.txt",
            "TXT_OLD (Year: Unknown)",
            0,
            "No data extracted",
            4,
        ),
        ("new_19.txt", "new_19.txt", "TXT_2018_2021 (Year: 2019)", 1, None, 5),
    ]
    assert read_report(output_dir, "cleaning_audit") == [(5, 1, 1, 2, 3)]
    assert read_report(output_dir, "date_losses") == [("2022.csv", 1)]
    assert read_report(output_dir, "failed_files") == [
        ("empty.txt", "legacy", "empty", 0, None)
    ]
    assert ("cloture", 1, pytest.approx(100 / 3)) in read_report(
        output_dir, "missing_values"
    )
    assert [
        len(read_report(output_dir, name))
        for name in ("year_distribution", "top_names", "preview")
    ] == [3, 3, 3]

    assert (
        main(["consolidate", root, str(output_dir), "--no-validate", "--decimal-comma"])
        == 0
    )
    assert [row[5] for row in read_csv_rows(output_dir, "quotes_csv")[1:]] == [
        "7.9",
        "7.9",
        "5.5",
        "1.5",
        "2.0",
    ]
    assert read_report(output_dir, "cleaning_audit") == [(5, 0, 0, 0, 5)]
    assert (output_dir / "notes.md").exists()


@pytest.mark.parametrize(
    ("command", "contents", "message"),
    [
        ("consolidate", {}, "does not exist"),
        ("consolidate", {"a.md": b"x"}, "No .txt or .csv file"),
        ("consolidate", {"a.txt": b"only a title"}, "No quote could be extracted"),
        ("merge-loose", {"a.csv": b"DATE;CODE\n1/1/2020;1"}, "No file has both"),
        (
            "analyse-years",
            {"a.csv": b"SEANCE,CODE,PRIX\n"},
            "columns: valeur, cloture. Available: seance, code, prix",
        ),
    ],
)
def test_jobs_without_valid_input_fail_and_write_nothing(
    spark, tmp_path, capsys, command, contents, message
):
    assert (
        main([command, write_tree(tmp_path / "in", contents), str(tmp_path / "out")])
        == 1
    )
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_quarantine_contains_lines_rejected_by_consolidation(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        main(["quarantine", write_tree(tmp_path / "in", ARCHIVE), str(output_dir)]) == 0
    )
    expected = [
        ("legacy", "2010/old.txt", line_no, "SEANCE GROUPE CODE", "noise")
        for line_no in (1, 3)
    ]
    assert_same_rows(pq.read_table(current(output_dir)), expected)


def test_table_commands_write_their_results(spark, sample_dir, tmp_path):
    quotes_path = f"{sample_dir}/daily_quotes.parquet"
    feed_path = f"{sample_dir}/quote_feed.parquet"
    assert main(["store-by-year", quotes_path, str(tmp_path / "store")]) == 0
    assert (
        main(
            ["query", "close_quality", sample_dir, "--output", str(tmp_path / "query")]
        )
        == 0
    )
    assert (
        main(["watch-feed", feed_path, str(tmp_path / "feed"), "--keep", "quality"])
        == 0
    )

    [(n_rows, *_)] = to_tuples(pq.read_table(current(tmp_path / "query")))
    assert (
        read_by_year(spark, str(tmp_path / "store")).count()
        == n_rows
        == pq.read_metadata(quotes_path).num_rows
    )
    daily_stats = (
        RevisableTable.open(spark, str(tmp_path / "feed" / "feed_quality"))
        .read()
        .collect()
    )
    assert sum(row.n_deliveries for row in daily_stats) == len(
        pq.read_table(feed_path)["delivery_id"].unique()
    )


def test_export_is_sorted_across_part_files(spark, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_quotes(read_table(spark, awkward_dir, "daily_quotes"), str(tmp_path))
    assert len(list(current(tmp_path).glob("quotes_csv/part-*"))) > 1
    sort_keys = [
        (not row[0], row[0].split("/")[::-1], row[3])
        for row in read_csv_rows(tmp_path, "quotes_csv")[1:]
        if row[3]
    ]
    assert sort_keys == sorted(sort_keys)


def test_export_is_replaced_only_by_a_successful_export(spark, tmp_path):
    def export_quote(code):
        export_quotes(make_df(spark, [make_quote(code=code)]), str(tmp_path))

    def read_exported_codes():
        return to_tuples(read_consolidated_csv(spark, str(tmp_path)).select("code"))

    export_quote("first")
    with stop_at_publication(1), pytest.raises(InterruptedError):
        export_quote("stopped")
    assert read_exported_codes() == [("first",)]
    export_quote("third")
    assert read_exported_codes() == [("third",)]


def test_export_round_trips_special_characters(spark, tmp_path):
    special_chars = [
        *map(chr, range(0x30)),
        "\\",
        "\x85",
        "\r\n",
        '""',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\U0001f600",
    ]
    names = [
        template.replace("?", char)
        for char in special_chars
        for template in ("?", "?a", "a?", "a?b", "?,?", '"?')
    ]
    path = str(tmp_path / "csv")
    export_quotes(
        make_df(spark, [make_quote(None, valeur=name) for name in names]), path
    )
    assert_same_rows(
        read_consolidated_csv(spark, path).select("valeur"), [(name,) for name in names]
    )


def test_export_round_trips_64_bit_counts(spark, tmp_path):
    counts = [(2**53 + 1,), (2**63 - 1,), (-(2**63),)]
    export_quotes(
        make_df(spark, [make_quote(quantite_negociee=count) for (count,) in counts]),
        str(tmp_path),
    )
    assert_same_rows(
        read_consolidated_csv(spark, str(tmp_path)).select("quantite_negociee"), counts
    )


def test_external_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    plain_csv = b"CODE,VALEUR\n" + b'1,"A, ""B"""\n' * 500
    write_tree(
        tmp_path, {"plain.csv": plain_csv, "broken.csv": plain_csv + b'2,"X\nY"\n'}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        plain_df, multiline_df = (
            read_consolidated_csv(spark, str(tmp_path / name))
            for name in ("plain.csv", "broken.csv")
        )
        assert plain_df.rdd.getNumPartitions() > 1
        assert_same_rows(plain_df, [("1", 'A, "B"')] * 500)
        assert_same_rows(multiline_df, [("1", 'A, "B"')] * 500 + [("2", "X\nY")])


@pytest.mark.parametrize("quoted_line_breaks", [True, False, None])
def test_external_csv_columns_are_resolved_by_header(
    spark, tmp_path, quoted_line_breaks
):
    content = b"\xef\xbb\xbfCLOTURE,NB_TRANSACTION,SEANCE,CODE\r\n1.5,12.0,5/3/2020,007\r\njunk,,x,008\r\n"
    df = read_consolidated_csv(
        spark, write_tree(tmp_path, {"a.csv": content}), quoted_line_breaks
    )
    assert df.columns == ["cloture", "nb_transaction", "seance", "code"]
    assert_same_rows(df, [(1.5, 12, "5/3/2020", "007"), (None, 0, "x", "008")])


@pytest.fixture
def consolidated_rows(spark):
    closes = [
        ("1/1/2020", None),
        ("2/1/2020", 1.0),
        ("3/1/2020", 2.0),
        ("4/1/2020", 3.0),
        ("5/1/2020", 4.0),
    ]
    closes += [("6/2/2020", 30.0), ("1/1/2021", 7.0), ("junk", 9.0)]
    rows = [
        make_quote(cloture=close) | {"seance": session} for session, close in closes
    ]
    return make_df(spark, rows, schema.CONSOLIDATED_ROW_SCHEMA)


def test_yearly_analysis_excludes_rows_with_invalid_dates(consolidated_rows, tmp_path):
    reports = analyse_years(consolidated_rows, str(tmp_path)).reports
    header, *rows = read_csv_rows(tmp_path, "closes_csv")
    assert header == ["SEANCE", "CODE", "VALEUR", "CLOTURE", "ANNEE"]
    assert min(rows) == ["2020-01-01", "A", "ALPHA", "0.0", "2020"]
    assert read_report(tmp_path, "shape") == [(8, 11)]
    assert min(read_report(tmp_path, "yearly_stats")) == (
        2020,
        6,
        6.67,
        2.5,
        11.52,
        0.0,
        30.0,
        1,
    )
    assert min(read_report(tmp_path, "box")) == (2020, 6, 1.25, 2.5, 3.75, 0.0, 4.0, 1)
    assert min(read_report(tmp_path, "density"))[3] == pytest.approx(0.039482, abs=1e-6)
    assert {("before", "cloture", 1, 12.5), ("after", "cloture", 0, 0.0)} <= set(
        read_report(tmp_path, "missing_values")
    )
    expected_counts = {
        "histogram": 60,
        "density": 200,
        "outliers": 1,
        "description": 3,
        "top_codes": 2,
        "monthly_means": 3,
    }
    expected_counts |= {"yearly_means": 2, "frequent_codes": 1, "years": 2}
    assert {name: reports[name].count() for name in expected_counts} == expected_counts


def test_overall_analysis_includes_rows_with_invalid_dates(consolidated_rows, tmp_path):
    analyse_overall(consolidated_rows, str(tmp_path))
    assert ["", "A", "ALPHA", "9.0"] in read_csv_rows(tmp_path, "closes_csv")
    assert read_report(tmp_path, "description") == [
        (8, 7.0, 9.77, 0.0, 1.75, 3.5, 7.5, 30.0)
    ]
    assert read_report(tmp_path, "top_codes") + read_report(tmp_path, "top_names") == [
        (1, "A", 7.0),
        (1, "ALPHA", 7.0),
    ]
    assert sum(row[-1] for row in read_report(tmp_path, "histogram")) == 8
    assert sum(row[-1] for row in read_report(tmp_path, "yearly_means")) == 7


@pytest.mark.parametrize(
    ("analyse", "still_missing"), [(analyse_years, 0), (analyse_overall, 1)]
)
def test_missing_values_are_counted_on_same_rows_before_and_after_fill(
    spark, tmp_path, analyse, still_missing
):
    rows = [
        make_quote(cloture=1.0) | {"seance": session}
        for session in ("1/1/2020", "junk", None)
    ]
    rows.append(make_quote(code=None) | {"seance": "2/1/2020"})
    analyse(make_df(spark, rows, schema.CONSOLIDATED_ROW_SCHEMA), str(tmp_path))
    before = {"seance": 1, "code": 1, "valeur": 0, "cloture": 1}
    after = {"seance": still_missing, "code": still_missing, "valeur": 0, "cloture": 0}
    counts_by_step = {"before": before, "after": after}
    expected = [
        (step, name, n, 25.0 * n)
        for step, counts in counts_by_step.items()
        for name, n in counts.items()
    ]
    assert_same_rows(read_report(tmp_path, "missing_values"), expected)
    assert read_report(tmp_path, "unreadable_dates") == [(1,)]


def test_all_ingestion_jobs_apply_the_same_ingest_config(spark, tmp_path):
    contents = {
        "cot.txt": "5/3/26 11 001 SOCIÉTÉ 7,8 7,9 7,7 8,0 120 4 948,0\n".encode(
            "latin-1"
        ),
        "cot.csv": "Date;Code;Valeur;Close\n5/3/26;002;SOCIÉTÉ;7,9\n".encode(),
    }
    root = write_tree(tmp_path / "in", contents)
    cli_options = ["--encoding", "ISO-8859-1", "--pivot", "49", "--decimal-comma"]
    readers = {
        "restate": lambda output_dir: spark.read.parquet(
            str(current(output_dir) / "quotes")
        ),
        "consolidate-new": lambda output_dir: IncrementalConsolidation(
            spark, str(output_dir)
        ).quotes(),
        "watch-files": lambda output_dir: RevisableTable.open(
            spark, str(output_dir / "extracted_quotes")
        ).read(),
    }
    expected = [(datetime.date(2026, 3, 5), "SOCIÉTÉ", 7.9)] * 2
    for command, read_output in readers.items():
        assert main([command, root, str(tmp_path / command), *cli_options]) == 0
        assert_same_rows(
            read_output(tmp_path / command).select("seance", "valeur", "cloture"),
            expected,
        )
    assert [row[0] for row in read_csv_rows(tmp_path / "restate", "quotes_csv")] == [
        "SEANCE",
        "05/03/2026",
        "05/03/2026",
    ]
    changes = [
        (row[0].year, row[3], *row[-2:])
        for row in read_report(tmp_path / "restate", "changes")
    ]
    assert sorted(changes) == [
        (1926, "SOCIT", 1, 0),
        (1926, "SOCIÉTÉ", 1, 0),
        *[(2026, "SOCIÉTÉ", 0, 1)] * 2,
    ]
    assert main(["merge-loose", root, str(tmp_path / "loose"), "--pivot", "49"]) == 0
    assert read_report(tmp_path / "loose", "summary") == [(1, [2026])]
    assert main(["consolidate", root, str(tmp_path / "refused"), "--pivot", "100"]) == 1


def test_failed_files_are_retried_only_when_requested(spark, tmp_path):
    root = write_tree(tmp_path / "in", {"new_19.txt": b""})
    table = IncrementalConsolidation(spark, str(tmp_path / "store"))
    assert table.take_in(FolderFiles(spark, root)) == 1
    write_tree(tmp_path / "in", {"new_19.txt": ARCHIVE["new_19.txt"]})
    files = FolderFiles(spark, root)
    assert [
        table.take_in(files, retry_failed) for retry_failed in (False, True, True)
    ] == [0, 1, 0]
    assert to_tuples(table.quotes().select("code", "first_run")) == [("002", 2)]


def test_many_distinct_headers_widen_only_the_csv_and_files_are_read_once(
    spark, tmp_path
):
    def make_csv(file_no: int) -> bytes:
        return "\n".join(
            [
                f"DATE;VALEUR;A{file_no:03};B{file_no:03}",
                *[f"1/1/2020;{file_no};a;b"] * 4,
            ]
        ).encode()

    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = make_df(
        spark,
        [{"path": f"{n}.csv", "content": make_csv(n)} for n in range(500)],
        schema.PACKED_FILE_SCHEMA,
    )
    files = PackedFiles(files_df.mapInArrow(count_reads, files_df.schema), size=lit(0))
    files.listing = PackedFiles(files_df).listing
    assert len(parse_files(files).columns) == 6
    merge_loose(files, str(tmp_path))
    assert read_count.value == 500
    header, *rows = read_csv_rows(tmp_path, "merged_csv")
    assert (len(header), len(rows)) == (1004, 2000)
    for row in rows:
        non_empty_cells = {
            name: cell for name, cell in zip(header[2:-2], row[2:-2]) if cell
        }
        assert non_empty_cells == {f"A{int(row[1]):03}": "a", f"B{int(row[1]):03}": "b"}


def test_loose_merge_aligns_every_column_by_name(spark, tmp_path):
    contents = {
        "a.csv": b"date;valeur;a.b;note;NOTE\n;X;1;p;q\n2022-01-03 10:30:00;X;2;;\nbad;X;3;;r\n",
        "b.txt": b"VALEUR,SEANCE,Note\nY,,s\n",
        "c.csv": b"DATE;CODE_VALEUR;VALEUR\n2021-02-01;007;Z\n",
        "d.csv": b"DATE;CODE\n2023-02-01;1\n",
        "e.csv": b"DATE;VALEUR;BOARD\n",
    }
    output_dir = tmp_path / "out"
    assert (
        main(["merge-loose", write_tree(tmp_path / "in", contents), str(output_dir)])
        == 0
    )
    assert read_csv_rows(output_dir, "merged_csv") == [
        [
            "SEANCE",
            "VALEUR",
            "A.B",
            "BOARD",
            "NOTE",
            "NOTE_2",
            "VALEUR_2",
            "SEANCE_ORIG",
            "ANNEE",
        ],
        ["2021-02-01 00:00:00", "007", "", "", "", "", "Z", "2021-02-01", "2021"],
        ["2022-01-03 10:30:00", "X", "1", "", "p", "q", "", "", "2022"],
        [
            "2022-01-03 10:30:00",
            "X",
            "2",
            "",
            "",
            "",
            "",
            "2022-01-03 10:30:00",
            "2022",
        ],
        ["2022-01-03 10:30:00", "X", "3", "", "", "r", "", "bad", "2022"],
        ["", "Y", "", "", "s", "", "", "", ""],
    ]
    assert read_report(output_dir, "summary") == [(5, [2021, 2022])]
    assert ("d.csv", "DATE", None, "missing_columns") in read_report(
        output_dir, "files"
    )


@pytest.mark.parametrize("publication", [1, 2])
def test_incremental_consolidation_resumes_after_interruption(
    spark, tmp_path, publication
):
    root = write_tree(
        tmp_path / "in", {"2022.csv": ARCHIVE["2022.csv"], "empty.txt": b""}
    )
    table = IncrementalConsolidation(spark, str(tmp_path / "store"))
    assert table.take_in(FolderFiles(spark, root)) == 2

    unpadded_csv = ARCHIVE["2022.csv"].replace(b"GAMMA ", b"GAMMA")
    write_tree(
        tmp_path / "in", {"copy.csv": ARCHIVE["2022.csv"], "unpadded.csv": unpadded_csv}
    )
    with stop_at_publication(publication), pytest.raises(InterruptedError):
        table.take_in(FolderFiles(spark, root))
    assert to_tuples(table.quotes().select("valeur", "first_run")) == [("GAMMA", 1)]

    assert table.take_in(FolderFiles(spark, root)) == 2
    assert main(["consolidate-new", root, str(tmp_path / "store")]) == 0
    assert_same_rows(
        table.quotes().select("valeur", "first_run"), [("GAMMA", 1), ("GAMMA", 2)]
    )
    expected = [
        ("2022.csv", 2, 1),
        ("empty.txt", 0, 1),
        ("copy.csv", 2, 2),
        ("unpadded.csv", 2, 2),
    ]
    assert_same_rows(table.ledger().select("path", "n_rows", "run"), expected)


def test_upsert_keeps_latest_delivery_despite_interruptions_replays_and_late_data(
    spark, tmp_path
):
    history = QuoteHistory(spark, str(tmp_path))
    history.load(
        make_df(
            spark,
            [
                make_quote(cloture=1.0),
                make_quote(cloture=2.0),
                make_quote("2010-01-04", cloture=3.0),
            ],
        )
    )
    rows_before = to_tuples(history.read())
    files_before = set(history.read().inputFiles())
    feed_df = make_df(
        spark,
        [
            make_delivery(1, 12, cloture=4.0),
            make_delivery(2, 12, code="B", cloture=5.0),
        ],
        schema.DELIVERY_SCHEMA,
    )

    with stop_at_publication(1), pytest.raises(InterruptedError):
        history.upsert(feed_df)
    assert_same_rows(history.read(), rows_before)

    history.upsert(feed_df)
    history.upsert(
        feed_df.union(
            make_df(spark, [make_delivery(3, 9, cloture=99.0)], schema.DELIVERY_SCHEMA)
        ).filter("delivery_id > 1")
    )
    expected = [("A", 3.0, "kept"), ("A", 4.0, "updated"), ("B", 5.0, "inserted")]
    assert_same_rows(history.read().select("code", "cloture", "outcome"), expected)
    assert [
        "part=2010" in file for file in files_before & set(history.read().inputFiles())
    ] == [True]


def test_upsert_rejects_mismatched_partition_period(
    spark, sample_dir, tmp_path, capsys
):
    upsert_args = ["upsert", f"{sample_dir}/quote_feed.parquet", str(tmp_path)]
    assert (
        main([*upsert_args, "--start-from", f"{sample_dir}/daily_quotes.parquet"]) == 0
    )
    assert main([*upsert_args, "--period", "month"]) == 1
    assert "split by year of seance, not by month of seance" in capsys.readouterr().err


def test_year_partitioned_table_is_fully_overwritten_and_prunes_partitions(
    spark, tmp_path
):
    path = tmp_path / "store"
    write_by_year(make_df(spark, [make_quote("2001-01-01")]), str(path))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_by_year(
            make_df(
                spark,
                [make_quote("2020-01-01"), make_quote("2021-01-01"), make_quote(None)],
            ),
            str(path),
        )
    assert_same_rows(
        read_by_year(spark, str(path)).select("annee"), [(2020,), (2021,), (None,)]
    )

    # Deliberately corrupt the 2021 partition so the read fails unless it is pruned.
    for part_file in current(path).glob("annee=2021/part-*"):
        part_file.write_bytes(b"not parquet")
    assert len(read_by_year(spark, str(path), 2020).collect()) == 1
