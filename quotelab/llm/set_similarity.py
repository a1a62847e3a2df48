"""What the exact Jaccard joins of lines and of documents have in common."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    explode,
    floor,
    isnull,
    struct,
    xxhash64,
)

from quotelab.llm.skew import join_salted
from quotelab.llm.staging import stage_table
from quotelab.scaling.workspace import MaterializedTable


def document_key() -> Column:
    """Names and orders documents by ``doc_id``, null last. It tells different texts under one id apart."""
    return struct(
        isnull("doc_id").alias("nameless"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("hash"),
    )


@dataclass(frozen=True)
class Jaccard:
    """A threshold as a fraction, so that a pair exactly on it is judged in integers."""

    numerator: int
    denominator: int

    @staticmethod
    def at_least(threshold: float) -> "Jaccard":
        """The threshold to four decimals."""
        fraction = Fraction(threshold).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"A Jaccard threshold is above 0 and at most 1, not {threshold}"
            )
        return Jaccard(fraction.numerator, fraction.denominator)

    def is_met(self, n_shared: Column, size: Column, other_size: Column) -> Column:
        """Whether sets of these sizes are similar if they share this many members."""
        return (
            n_shared.cast("long") * self.denominator
            >= (size + other_size - n_shared).cast("long") * self.numerator
        )

    def largest_partner(self, n_shared: Column, size: Column) -> Column:
        """The size of the largest set that is similar to one of this size if they share this many members."""
        return (
            floor(
                n_shared.cast("long")
                * (self.numerator + self.denominator)
                / self.numerator
            )
            - size
        )

    def most_missing(self, size: Column) -> Column:
        """How many of a set's members any similar set lacks at most."""
        return floor(
            size.cast("long") * (self.denominator - self.numerator) / self.denominator
        )

    def verify(
        self, candidates: DataFrame, sets: MaterializedTable, lasting: bool = False
    ) -> MaterializedTable:
        """The similar ones among distinct pairs of ``set_id`` and ``other_id``, with ``n_shared`` and ``n_either``.

        ``sets`` has the ``members`` of each ``set_id``. One set may be in very many pairs, on either side.
        """
        pairs = stage_table(
            candidates.select("set_id", "other_id"), "candidate-pairs"
        ).table
        joined = pairs
        for key, name in (("set_id", "own"), ("other_id", "others")):
            members = sets.table.select(
                col("set_id").alias(key), col("members").alias(name)
            )
            lookup = MaterializedTable(members, sets.n_rows, sets.n_bytes, {})
            joined = join_salted(
                joined, lookup, key, pairs.groupBy(key).agg(count("*").alias("n_rows"))
            )
        # Behind a generator, the intersection is computed once and not again for every use in the filter.
        n_shared = explode(array(F.size(array_intersect("own", "others")))).alias(
            "n_shared"
        )
        sizes = (F.size("own").alias("size"), F.size("others").alias("other_size"))
        counted = joined.select("set_id", "other_id", *sizes, n_shared)
        similar = counted.filter(
            self.is_met(col("n_shared"), col("size"), col("other_size"))
        )
        n_either = (col("size") + col("other_size") - col("n_shared")).alias("n_either")
        return stage_table(
            similar.select("set_id", "other_id", "n_shared", n_either),
            "similar-pairs",
            lasting,
        )
