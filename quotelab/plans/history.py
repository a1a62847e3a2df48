"""Quote history table that supports upserting deliveries and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from quotelab.operators.cleaning import nullify_non_finite
from quotelab.operators.deliveries import (
    KEPT,
    VERSION_COLUMNS,
    apply_deliveries,
    filter_keyed_quotes,
)
from quotelab.schema import DELIVERY_SCHEMA, QUOTE_COLUMNS
from quotelab.sources.revisable import RevisableTable, partition_by_period

_HISTORY_SCHEMA = StructType([*DELIVERY_SCHEMA, StructField("outcome", StringType())])


class QuoteHistory:
    """Quotes partitioned by calendar ``period``. An upsert rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, period: str = "year") -> None:
        self._table = RevisableTable(
            spark, path, _HISTORY_SCHEMA, partition_by_period("seance", period)
        )

    def load(self, quotes: DataFrame) -> None:
        """Overwrite the entire history with the given quotes."""
        null_version_columns = {
            name: lit(None).cast(DELIVERY_SCHEMA[name].dataType)
            for name in VERSION_COLUMNS
        }
        rows = nullify_non_finite(quotes).withColumns(
            null_version_columns | {"outcome": lit(KEPT)}
        )
        self._table.replace(rows, emptied=self._table.parts())

    def upsert(self, deliveries: DataFrame) -> None:
        """Upsert the latest delivery for each (session, code) key."""
        self._table.merge(
            filter_keyed_quotes(deliveries).select(*DELIVERY_SCHEMA.names),
            apply_deliveries,
        )

    def read(self) -> DataFrame:
        """Return the current quotes with their ``outcome``: ``kept``, ``updated`` or ``inserted``."""
        return self._table.read().select(*QUOTE_COLUMNS, "outcome")
