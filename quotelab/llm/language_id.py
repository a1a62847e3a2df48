"""Language identification with one interpolated Kneser-Ney character 4-gram model per language.

Each text is assigned the language whose model gives the lowest cross-entropy per character. The rejection threshold is
calibrated on held-out labelled texts. Texts are normalized to lowercase letters, with each run of other characters
replaced by a single boundary symbol.

N-grams are never pruned. Models that fit in memory are shipped to the tasks; larger ones stay in tables and are joined.
"""

import functools
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from quotelab.llm.arrays import SortedHashIndex, mix64, run_start_mask
from quotelab.llm.batches import (
    slice_text_batches,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    with_text_columns,
)
from quotelab.llm.letters import encode_letters, build_symbol_table
from quotelab.llm.skew import join_salted
from quotelab.llm.staging import scratch_space, stage_table
from quotelab.llm.stored_ngrams import NGRAM_ORDER, SYMBOL_BITS, StoredKneserNey
from quotelab.scaling.joins import broadcast_if_small

UNDETERMINED = "und"
PREDICTION_FIELDS = (
    "lang_pred string",
    "score double",
    "rejected boolean",
    "cross_entropy double",
    "evidence double",
)

MAX_NGRAMS = 1_000_000
CALIBRATION_FOLDS = 10
# Upper bound on a text's effective length, since adjacent characters are not independent observations.
EVIDENCE_CHARS = 400
MERGE_ROWS = 2**20


def extract_ngrams(
    texts: pa.Array, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and the per-text offsets. Texts are left-padded with boundaries."""
    sequence, offsets = encode_letters(texts, symbols)
    padded = np.concatenate([np.zeros(NGRAM_ORDER - 1, np.uint16), sequence])
    ngrams = np.empty((len(sequence), NGRAM_ORDER), "<u2")
    for lag in range(NGRAM_ORDER):
        ngrams[:, lag] = padded[NGRAM_ORDER - 1 - lag : len(padded) - lag]
    for position in range(NGRAM_ORDER - 1):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]], position + 1 :] = 0
    return ngrams.view("<u8").ravel(), offsets


def _ngram_suffix(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (SYMBOL_BITS * n_symbols) - 1)


class _NgramTable:
    """A lookup table from n-gram hash to value, backed by a sorted array."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray, default: float) -> None:
        hashes = mix64(ngrams)
        order = np.argsort(hashes)
        self._hashes = SortedHashIndex(hashes[order])
        self._values = np.append(values[order], default).astype(np.float32)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self._values[self._hashes.find(hashes)]


class KneserNey:
    """The model for one language. Each order stores discounted n-gram probabilities and context backoff weights.

    Lower orders use continuation counts. Discounts use Ney's estimate from the counts of counts.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(ngrams)
        ngrams, counts = ngrams[order], counts[order]
        self._orders: list[tuple[_NgramTable, _NgramTable]] = []
        for n in range(NGRAM_ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1) + 1
            n2 = np.count_nonzero(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            contexts = ngrams >> np.uint64(SYMBOL_BITS)
            is_first = run_start_mask(contexts)
            context_ids = np.cumsum(is_first) - 1
            totals = np.bincount(context_ids, counts)
            discounted = _NgramTable(
                ngrams, (counts - discount) / totals[context_ids], 0.0
            )
            backoff = _NgramTable(
                contexts[is_first], discount * np.bincount(context_ids) / totals, 1.0
            )
            self._orders.insert(0, (discounted, backoff))
            ngrams, counts = np.unique(_ngram_suffix(ngrams, n - 1), return_counts=True)

    @staticmethod
    def keys(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the n-gram and context hashes for each order. These lookup keys are shared by all languages."""
        return [
            (
                mix64(_ngram_suffix(ngrams, n)),
                mix64(_ngram_suffix(ngrams, n) >> np.uint64(SYMBOL_BITS)),
            )
            for n in range(1, NGRAM_ORDER + 1)
        ]

    def probabilities(self, keys: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probabilities = np.float64(2.0**-SYMBOL_BITS)
        for (discounted, backoff), (ngrams, contexts) in zip(
            self._orders, keys, strict=True
        ):
            probabilities = discounted[ngrams] + backoff[contexts] * probabilities
        return probabilities


@dataclass(frozen=True, kw_only=True)
class LanguageModels(ABC):
    """Per-language models in alphabetical order, with calibration statistics from held-out texts."""

    symbols: np.ndarray
    languages: list[str]
    usual_entropies: dict[str, float] = field(default_factory=dict)
    max_surprise: float = np.inf

    @abstractmethod
    def judge(self, documents: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Score the full ``text`` of each row and add ``columns``, which must be a prefix of ``PREDICTION_FIELDS``."""

    def _decider(self) -> Callable[..., tuple[np.ndarray, ...]]:
        median_entropies = np.array(
            [
                *(self.usual_entropies.get(lang, np.inf) for lang in self.languages),
                np.inf,
            ]
        )
        return functools.partial(
            _predict_languages, self.languages, median_entropies, self.max_surprise
        )


@dataclass(frozen=True, kw_only=True)
class _InMemoryModels(LanguageModels):
    """Models held entirely in memory by every task."""

    models: list[KneserNey]

    def judge(self, documents: DataFrame, columns: Sequence[str]) -> DataFrame:
        schema = ", ".join(columns)
        return with_text_columns(
            documents,
            sanitize_text(),
            schema,
            lambda texts: self._verdicts(texts)[: len(columns)],
        )

    def _verdicts(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        ngrams, offsets = extract_ngrams(texts, self.symbols)
        encoded = pa.array(ngrams).dictionary_encode()
        keys = KneserNey.keys(encoded.dictionary.to_numpy())
        # Append a zero-cost sentinel so that trailing texts without symbols have a valid reduceat offset.
        indices = np.append(encoded.indices.to_numpy(), len(encoded.dictionary))
        total_bits = np.zeros((max(len(self.models), 1), len(texts)))
        for row, model in zip(total_bits, self.models, strict=False):
            bits = np.append(-np.log2(model.probabilities(keys)), 0.0)
            row[:] = np.add.reduceat(bits[indices], offsets[:-1])
        return self._decider()(total_bits, np.diff(offsets), _has_letter(texts))


@dataclass(frozen=True, kw_only=True)
class _TableBackedModels(LanguageModels):
    """Models stored in tables. Tasks cache the bit costs of ``frequent`` n-grams, so only rare ones are joined."""

    models: StoredKneserNey
    frequent: SortedHashIndex
    frequent_bits: np.ndarray

    def judge(self, documents: DataFrame, columns: Sequence[str]) -> DataFrame:
        predict = self._decider()
        n_languages = len(self.languages)
        names = [column.split()[0] for column in columns]

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = batch["bits"].flatten().to_numpy().reshape(-1, n_languages).T
                outputs = predict(
                    bits,
                    batch["length"].to_numpy(),
                    batch["has_letter"].to_numpy(False),
                )
                packed = pa.StructArray.from_arrays(
                    [pa.array(values) for values in outputs[: len(names)]], names
                )
                yield pa.record_batch(
                    [batch["digest"], batch["n_rows"], packed],
                    ["digest", "n_rows", "verdict"],
                )

        digest = unhex(sha2(sanitize_text(), 256)).alias("digest")
        schema = f"digest binary, n_rows long, verdict struct<{', '.join(columns)}>"
        with scratch_space(documents.sparkSession):
            total_bits = self._sum_bits(documents.select(digest, sanitize_text()))
            predictions = stage_table(
                total_bits.mapInArrow(predict_partition, schema),
                "language-verdicts",
                lasting=True,
            )
        # Documents may contain map columns, which Spark cannot hash, so salt on the row cast to a string.
        keyed = documents.select(digest, struct("*").alias("row"))
        scored = join_salted(
            keyed, predictions, "digest", spread_by=[col("row").cast("string")]
        )
        prediction_col = unique_column_name(documents, "verdict")
        scored = scored.select("row.*", col("verdict").alias(prediction_col))
        return with_struct_fields(scored, col(prediction_col), names).drop(
            prediction_col
        )

    def _sum_bits(self, texts: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``length``, ``has_letter`` and the per-language total ``bits`` for each ``digest``."""
        symbols = self.symbols
        frequent = self.frequent
        frequent_bits = self.frequent_bits

        def score_frequent_ngrams(
            texts: pa.Array,
        ) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
            ngrams, offsets = extract_ngrams(texts, symbols)
            encoded = pa.array(ngrams).dictionary_encode()
            indices = frequent.find(mix64(encoded.dictionary.to_numpy()))[
                encoded.indices.to_numpy()
            ]
            text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            sums = np.array(
                [
                    np.bincount(text_indices, bits[indices], len(texts))
                    for bits in frequent_bits
                ],
                float,
            )
            partial_bits = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(sums), sums.T.ravel()
            )
            missing = np.flatnonzero(indices == len(frequent))
            rare_ngrams = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), ngrams[missing].view(np.int64)
            )
            return np.diff(offsets), _has_letter(texts), partial_bits, rare_ngrams

        schema = "length long, has_letter boolean, bits array<double>, rare array<long>"
        partial_scores = with_text_columns(
            texts, col("text"), schema, score_frequent_ngrams
        ).groupBy("digest")
        dedup_aggs = [
            any_value(name).alias(name)
            for name in ("length", "has_letter", "bits", "rare")
        ]
        partial_scores = partial_scores.agg(
            count("*").alias("n_rows"), *dedup_aggs
        ).withColumn("text_id", monotonically_increasing_id())
        partial_scores = stage_table(partial_scores, "language-texts").table

        rare_ngrams = partial_scores.select("text_id", explode("rare").alias("gram"))
        rare_counts = stage_table(
            rare_ngrams.groupBy("gram").agg(count("*").alias("n_rows")), "rare-ngrams"
        ).table
        joined = join_salted(
            rare_ngrams,
            stage_table(self.models.with_bits(rare_counts), "rare-bits"),
            "gram",
        )
        total_bits = array(
            *(F.sum(col("bits")[i]) for i in range(len(self.languages)))
        ).alias("bits")
        sums = (
            joined.select("text_id", "bits")
            .union(partial_scores.select("text_id", "bits"))
            .groupBy("text_id")
            .agg(total_bits)
        )
        return partial_scores.drop("bits", "rare").join(sums, "text_id")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(False)


def _predict_languages(
    languages: list[str],
    usual: np.ndarray,
    max_surprise: float,
    bits: np.ndarray,
    lengths: np.ndarray,
    has_letter: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute the ``PREDICTION_FIELDS`` columns from ``bits``, which has a row per language and a column per text."""
    lengths = np.maximum(lengths, 1)
    entropies = bits / lengths
    best_idx = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    evidence = np.sqrt(1 / (1 / lengths + 1 / EVIDENCE_CHARS))
    is_outlier = (min_entropy - usual[best_idx]) * evidence > max_surprise
    confidence = 1 / np.exp2((min_entropy - entropies) * evidence).sum(axis=0)
    is_scorable = has_letter & bool(languages)
    labels = np.array([*languages, UNDETERMINED], object)[
        np.where(is_scorable, best_idx, -1)
    ]
    return (
        labels,
        confidence * is_scorable,
        is_outlier | ~is_scorable,
        np.ma.array(min_entropy, mask=~is_scorable),
        evidence,
    )


def fit_language_models(
    documents: DataFrame, rejection_rate: float = 0.01, max_ngrams: int = MAX_NGRAMS
) -> LanguageModels:
    """Train on the full ``text`` of all documents with a non-null ``lang``. Rows are not deduplicated.

    The models keep every 4-gram. ``max_ngrams`` only limits how many are collected and shipped to tasks: larger models
    stay in shared storage and give the same results. ``rejection_rate`` is the target false rejection rate for unseen
    texts in the known languages; it is calibrated on a 10% holdout, using models trained on the other 90%.
    """
    symbols = build_symbol_table()
    labelled = documents.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"),
        (pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0).alias("held_out"),
        sanitize_text(),
    )
    with scratch_space(documents.sparkSession):
        counts = stage_table(_count_ngrams(labelled, symbols), "language-ngrams")
        if counts.n_rows <= max_ngrams:
            collected = counts.table.toArrow()
            calibration_models, final_models = (
                _estimate_in_memory(collected, count_col, symbols)
                for count_col in ("n_seen", "n_all")
            )
        else:
            calibration_models = _estimate_in_tables(
                counts.table, "n_seen", symbols, max_ngrams, lasting=False
            )
            final_models = _estimate_in_tables(
                counts.table, "n_all", symbols, max_ngrams, lasting=True
            )
        median_entropies, rejection_threshold = _calibrate(
            labelled.filter("held_out"), calibration_models, rejection_rate
        )
    return replace(
        final_models, usual_entropies=median_entropies, max_surprise=rejection_threshold
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``rejected`` and ``cross_entropy``, computed from the full ``text`` of each row.

    ``score`` is the confidence in the best language, from 0 to 1, normalized over the known languages; ties are broken
    alphabetically. ``rejected`` means that even the best model fits the text worse than texts in its own language, so
    the text is probably in an unknown language. Null texts, texts without letters, and all texts if no language was
    trained are rejected as ``und``, with score 0 and null cross-entropy. Existing columns with these four names are
    overwritten.

    In-memory models need no shuffle. Table-backed models eagerly join the texts' rare n-grams, and the returned
    DataFrame joins the predictions to a second scan of the documents.
    """
    return models.judge(documents, PREDICTION_FIELDS[:4])


def _count_ngrams(labelled: DataFrame, symbols: np.ndarray) -> DataFrame:
    keys = ["lang", "held_out", "gram"]

    def merge_counts(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        if tables:
            summed = (
                pa.concat_tables(tables)
                .group_by(keys, use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from summed.select([*keys, "n_sum"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[pa.Table] = []
        for batch in slice_text_batches(batches):
            for group in (
                pa.table(batch)
                .group_by(keys[:2], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                in_group = pc.and_(
                    *(pc.equal(batch[key], value) for key, value in group.items())
                )
                group_counts = pc.value_counts(
                    extract_ngrams(batch["text"].filter(in_group), symbols)[0].view(
                        np.int64
                    )
                )
                key_columns = {
                    key: pa.repeat(value, len(group_counts))
                    for key, value in group.items()
                }
                tables.append(
                    pa.table(
                        key_columns
                        | {
                            "gram": group_counts.field("values"),
                            "n": group_counts.field("counts"),
                        }
                    )
                )
            if sum(map(len, tables)) >= MERGE_ROWS:
                yield from merge_counts(tables)
                tables = []
        yield from merge_counts(tables)

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, held_out boolean, gram long, n_sum long"
    )
    train_count = when(col("held_out"), 0).otherwise(col("n_sum"))
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n_sum").alias("n_all"), F.sum(train_count).alias("n_seen")
    )


def _estimate_in_memory(
    counts: pa.Table, count_col: str, symbols: np.ndarray
) -> LanguageModels:
    counts = counts.filter(pc.field(count_col) > 0)
    languages = sorted(counts["lang"].unique().to_pylist())
    language_counts = (counts.filter(pc.field("lang") == lang) for lang in languages)
    models = [
        KneserNey(rows["gram"].to_numpy().view(np.uint64), rows[count_col].to_numpy())
        for rows in language_counts
    ]
    return _InMemoryModels(symbols=symbols, languages=languages, models=models)


def _estimate_in_tables(
    counts: DataFrame,
    count_col: str,
    symbols: np.ndarray,
    max_ngrams: int,
    lasting: bool,
) -> LanguageModels:
    counts = counts.select("lang", "gram", col(count_col).alias("n")).filter("n > 0")
    models = StoredKneserNey.of(counts, lasting)
    languages = models.languages
    if not languages:
        return _InMemoryModels(symbols=symbols, languages=[], models=[])
    frequent = models.with_bits(
        _most_frequent_ngrams(counts, max_ngrams // len(languages))
    ).toArrow()
    hashes = mix64(frequent["gram"].to_numpy().view(np.uint64))
    order = np.argsort(hashes)
    bits = np.zeros((len(languages), len(order) + 1))
    bits[:, :-1] = (
        pc.list_flatten(frequent["bits"])
        .to_numpy()
        .reshape(-1, len(languages))[order]
        .T
    )
    return _TableBackedModels(
        symbols=symbols,
        languages=languages,
        models=models,
        frequent=SortedHashIndex(hashes[order]),
        frequent_bits=bits,
    )


def _most_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Return each ``gram`` above the lowest count threshold that selects at most ``limit`` n-grams."""
    binned = counts.groupBy("gram").agg(floor(4 * log2(F.sum("n"))).alias("band"))
    bin_sizes = dict(binned.groupBy("band").count().collect())
    top_bins = [
        bin_id
        for bin_id in bin_sizes
        if sum(n for other, n in bin_sizes.items() if other >= bin_id) <= limit
    ]
    return stage_table(
        binned.filter(col("band").isin(top_bins)).select("gram"), "frequent-ngrams"
    ).table


def _calibrate(
    held_out: DataFrame, models: LanguageModels, rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's median cross-entropy and the rejection threshold on the weighted excess over it."""
    scored = models.judge(held_out, PREDICTION_FIELDS).withColumnRenamed(
        "cross_entropy", "entropy"
    )
    correct = scored.filter(
        (col("lang_pred") == col("lang")) & col("entropy").isNotNull()
    )
    samples = stage_table(
        correct.select("lang", "entropy", "evidence"), "language-fits"
    )
    if not samples.n_rows:
        return {}, np.inf
    medians = stage_table(
        samples.table.groupBy("lang").agg(
            percentile_approx("entropy", 0.5).alias("usual")
        ),
        "medians",
    )
    outlier_score = (col("entropy") - col("usual")) * col("evidence")
    threshold = samples.table.join(broadcast_if_small(medians), "lang").agg(
        percentile_approx(outlier_score, 1 - rejection_rate)
    )
    return dict(medians.table.collect()), threshold.first()[0]
