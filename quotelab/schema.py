"""Quote column definitions and the table schemas built from them.

``seance`` is the trading session, ``groupe`` the quotation group, ``code`` the security's code and
``valeur`` its name. The price columns are open, close, low and high, in that order. The count columns are
shares traded and number of trades, and ``capitaux`` is the turnover.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IDENTIFIER_COLUMNS = ("groupe", "code", "valeur")
PRICE_COLUMNS = ("ouverture", "cloture", "plus_bas", "plus_haut")
COUNT_COLUMNS = ("quantite_negociee", "nb_transaction")
AMOUNT_COLUMNS = (*PRICE_COLUMNS, "capitaux")
MEASURE_COLUMNS = (*PRICE_COLUMNS, *COUNT_COLUMNS, "capitaux")
QUOTE_COLUMNS = ("seance", *IDENTIFIER_COLUMNS, *MEASURE_COLUMNS)
QUOTE_KEY = ("seance", "code")
SORT_COLUMNS = ("seance", "valeur", "groupe", "code", *MEASURE_COLUMNS)
CLOSE_COLUMNS = ("seance", "code", "valeur", "cloture")

QUOTE_TYPES: dict[str, DataType] = {
    "seance": DateType(),
    **dict.fromkeys(IDENTIFIER_COLUMNS, StringType()),
    **{
        name: LongType() if name in COUNT_COLUMNS else DoubleType()
        for name in MEASURE_COLUMNS
    },
}


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


QUOTE_SCHEMA = build_schema(**QUOTE_TYPES)
CONSOLIDATED_ROW_SCHEMA = build_schema(**QUOTE_TYPES | {"seance": StringType()})
DELIVERY_SCHEMA = build_schema(
    delivery_id=LongType(), received_at=TimestampType(), **QUOTE_TYPES
)
PACKED_FILE_SCHEMA = build_schema(
    path=StringType(), modified_at=TimestampType(), content=BinaryType()
)
REPORT_LINE_SCHEMA = build_schema(
    path=StringType(), line_no=LongType(), line=StringType()
)
UNTYPED_ROW_SCHEMA = build_schema(
    path=StringType(), row_no=LongType(), **dict.fromkeys(QUOTE_COLUMNS, StringType())
)
