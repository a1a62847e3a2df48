"""Incremental consolidation that ingests only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_from_unix_date, lit, unix_date
from pyspark.sql.types import IntegerType, StringType

from quotelab.operators.archive import OUTCOME_TYPES, extract_quotes, get_file_outcomes
from quotelab.operators.cleaning import deduplicate_complete_quotes, trim_identifiers
from quotelab.scaling.workspace import scratch_table
from quotelab.schema import QUOTE_COLUMNS, QUOTE_TYPES, build_schema
from quotelab.sources.file_sets import FileSet
from quotelab.sources.revisable import RevisableTable, partition_by_value


class IncrementalConsolidation:
    """A quotes table and a ledger of its source files, both partitioned by run.

    Each run writes its quotes first and commits by writing the ledger. Readers ignore quotes from an
    uncommitted run, and the next run reuses its ID and overwrites them. Quotes are stored untrimmed
    because deduplication happens before trimming.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        quote_schema = build_schema(**QUOTE_TYPES, first_run=IntegerType())
        ledger_schema = build_schema(**OUTCOME_TYPES, run=IntegerType())
        self._quotes = RevisableTable(
            spark, f"{folder}/quotes", quote_schema, partition_by_value("first_run")
        )
        self._ledger = RevisableTable(
            spark, f"{folder}/ledger", ledger_schema, partition_by_value("run")
        )

    def ledger(self) -> DataFrame:
        """Return all processed files, including failed ones, with their outcome and ``run``."""
        return self._ledger.read()

    def quotes(self) -> DataFrame:
        """Return the cleaned quotes from committed runs, each with the ``first_run`` that ingested it."""
        return trim_identifiers(self._quotes.read(self._ledger.parts()))

    def take_in(self, files: FileSet, retry_failed: bool = False) -> int:
        """Ingest the files that are not yet in the ledger and return the number of files processed.

        With ``retry_failed``, files that have never yielded a quote are also reprocessed, in case the failure was
        transient. Each retry adds another row to the ledger.
        """
        committed_runs = self._ledger.parts()
        ledger = self.ledger()
        processed_files = (
            ledger.filter(col("failure").isNull()) if retry_failed else ledger
        )
        with (
            scratch_table(
                self._spark, "new-files", build_schema(path=StringType())
            ) as listing,
            scratch_table(
                self._spark,
                "new-quotes",
                build_schema(path=StringType(), **QUOTE_TYPES),
            ) as extracted,
        ):
            for batch in files.without(processed_files) if committed_runs else [files]:
                listing.append(batch.listing())
                extracted.append(extract_quotes(batch))
            n_files = listing.read().count()
            run_id = max(committed_runs, default=0) + 1
            if n_files:
                new_quotes = self._not_yet_stored(extracted.read(), committed_runs)
                self._quotes.replace_part(
                    run_id, new_quotes.withColumn("first_run", lit(run_id))
                )
                outcomes = get_file_outcomes(
                    listing.read(), extracted.read(), files.conventions
                )
                self._ledger.replace_part(
                    run_id, outcomes.withColumn("run", lit(run_id))
                )
        return n_files

    def _not_yet_stored(
        self, extracted: DataFrame, committed_runs: list[int]
    ) -> DataFrame:
        quotes = deduplicate_complete_quotes(extracted)
        if not committed_runs:
            return quotes
        # Only stored quotes from the same sessions can be duplicates. The range filter enables Parquet data skipping,
        # and the broadcast semi join on sessions (at most one per day) keeps the remaining history out of the shuffle.
        day_bounds = extracted.agg(
            F.min(unix_date("seance")), F.max(unix_date("seance"))
        ).first()
        min_date, max_date = (date_from_unix_date(lit(day)) for day in day_bounds)
        sessions = broadcast(extracted.select("seance").distinct())
        existing = self._quotes.read(committed_runs).filter(
            col("seance").between(min_date, max_date)
        )
        return quotes.subtract(
            existing.join(sessions, "seance", "left_semi").select(*QUOTE_COLUMNS)
        )
