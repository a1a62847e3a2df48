"""Kneser-Ney models that are too large for task memory, stored unpruned in tables and queried with joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    log2,
    map_from_entries,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from quotelab.llm.staging import stage_table

# An n-gram is packed into 64 bits, 16 per symbol, with the last symbol in the low bits. Symbol 0 marks a boundary.
NGRAM_ORDER = 4
SYMBOL_BITS = 16


@dataclass(frozen=True)
class StoredKneserNey:
    """Table-backed models for all languages, with per-language counts for the n-grams and contexts of each ``order``.

    ``languages`` is sorted alphabetically.
    """

    languages: list[str]
    discounts: dict[tuple[int, str], float]
    grams: DataFrame
    contexts: DataFrame

    @staticmethod
    def of(counts: DataFrame, lasting: bool) -> "StoredKneserNey":
        """Fit the models from highest-order n-gram counts, given as a positive ``n`` per ``lang`` and ``gram``."""
        all_counts = counts.withColumn("order", lit(NGRAM_ORDER))
        for order in range(NGRAM_ORDER - 1, 0, -1):
            counts = counts.groupBy("lang", _ngram_suffix(order).alias("gram")).agg(
                F.count("*").alias("n")
            )
            all_counts = all_counts.unionByName(counts.withColumn("order", lit(order)))
        all_counts = stage_table(all_counts, "ngram-counts").table

        n_singletons, n_doubletons = (count_if(col("n") == n) + 1 for n in (1, 2))
        discounts = (
            all_counts.groupBy("order", "lang")
            .agg(n_singletons / (n_singletons + 2 * n_doubletons))
            .collect()
        )
        context_stats = struct(
            F.sum("n").alias("total"), F.count("*").alias("n_followers")
        ).alias("sums")
        contexts = all_counts.groupBy("order", "lang", _ngram_context()).agg(
            context_stats
        )

        def stage_language_maps(
            df: DataFrame, key_col: str, value_col: str
        ) -> DataFrame:
            language_map = map_from_entries(
                collect_list(struct("lang", value_col))
            ).alias(value_col)
            return stage_table(
                df.groupBy("order", key_col).agg(language_map),
                f"language-{key_col}s",
                lasting,
            ).table

        return StoredKneserNey(
            sorted({row.lang for row in discounts}),
            {(order, lang): discount for order, lang, discount in discounts},
            stage_language_maps(all_counts, "gram", "n"),
            stage_language_maps(contexts, "context", "sums"),
        )

    def with_bits(self, ngrams: DataFrame) -> DataFrame:
        """Add ``bits``, the surprisal of each n-gram's last symbol per language. ``gram`` must be unique."""
        bits = transform("probabilities", lambda probability: -log2(probability))
        return self._with_probabilities(ngrams, NGRAM_ORDER).select(
            *ngrams.columns, bits.alias("bits")
        )

    def _with_probabilities(self, ngrams: DataFrame, order: int) -> DataFrame:
        """Add per-language ``probabilities``, interpolated recursively with the lower orders.

        Each order processes distinct n-grams, which limits skew: no join key has more rows than there are symbols.
        """
        if order == 1:
            df = ngrams.withColumn(
                "lower", array_repeat(lit(2.0**-SYMBOL_BITS), len(self.languages))
            )
        else:
            suffixes = ngrams.select(_ngram_suffix(order - 1).alias("gram")).distinct()
            lower_order = self._with_probabilities(suffixes, order - 1).toDF(
                "ending", "lower"
            )
            df = ngrams.withColumn("ending", _ngram_suffix(order - 1)).join(
                lower_order.hint("merge"), "ending"
            )
        # Force sort-merge joins: these tables compress so well that Spark would broadcast ones that are far too large.
        grams, contexts = (
            table.filter(col("order") == order).drop("order").hint("merge")
            for table in (self.grams, self.contexts)
        )
        df = (
            df.join(grams, "gram", "left")
            .select("*", _ngram_context())
            .join(contexts, "context", "left")
        )
        discounts = lit([self.discounts[order, lang] for lang in self.languages])

        def interpolate(lower_prob: Column, lang_index: Column) -> Column:
            count, context_stats = (
                try_element_at(name, lit(self.languages)[lang_index])
                for name in ("n", "sums")
            )
            mass = (
                zeroifnull(count - discounts[lang_index])
                + discounts[lang_index] * context_stats["n_followers"] * lower_prob
            )
            return coalesce(mass / context_stats["total"], lower_prob)

        return df.select(
            *ngrams.columns, transform("lower", interpolate).alias("probabilities")
        )


def _ngram_suffix(n_symbols: int) -> Column:
    return col("gram").bitwiseAND(2 ** (SYMBOL_BITS * n_symbols) - 1)


def _ngram_context() -> Column:
    return shiftrightunsigned("gram", SYMBOL_BITS).alias("context")
