"""Toxicity scoring of deobfuscated text.

A weighted lexicon is learned from the words and word prefixes that are much more likely in texts labeled toxic. Texts
are scored on the density and variety of their lexicon hits, using a logistic model fitted on leave-one-out features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, median, posexplode, zeroifnull

from quotelab.llm.arrays import (
    BYTE_MASKS,
    SortedHashIndex,
    Words,
    mix64,
    lengths_to_offsets,
    sigmoid,
)
from quotelab.llm.batches import slice_text_batches, sanitize_text, with_text_columns
from quotelab.llm.deobfuscation import Deobfuscator
from quotelab.llm.ordinal import (
    OrdinalModel,
    SparseRows,
    fit_ordinal,
    sample_labelled_documents,
)
from quotelab.llm.shingles import compute_shingle_sets
from quotelab.llm.staging import stage_table

MAX_EXAMPLES = 10_000
MAX_TERMS = 100_000
STEM_BYTES = (4, 5, 6, 8)
# Assume that one term in a thousand is toxic, and that such a term is TOXIC_LIFT times more likely in a toxic text.
PRIOR_LOG_ODDS = np.log(1 / 1000)
TOXIC_LIFT = 50
N_MINHASHES = 5
# Added to the word count to smooth hit density, so a single hit does not dominate the score of a very short text.
PADDING_WORDS = 50


@dataclass(frozen=True)
class _Vocabulary:
    """The distinct words in a batch of texts, with their term hashes and sparse per-text counts.

    ``terms`` has one row for whole words and one row for each stem length.
    """

    terms: np.ndarray
    texts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "_Vocabulary":
        words = Words.folded(texts)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab_size = max(len(encoded.dictionary), 1)
        prefixes = np.zeros(len(encoded.dictionary), np.uint64)
        prefixes[word_ids] = words.heads()
        stems = [
            mix64(mix64(prefixes & BYTE_MASKS[n]) + np.uint64(n)) for n in STEM_BYTES
        ]
        pairs, counts = np.unique(
            words.owners() * vocab_size + word_ids, return_counts=True
        )
        return _Vocabulary(
            np.array([encoded.dictionary.to_numpy(), *stems]),
            *np.divmod(pairs, vocab_size),
            counts,
        )


@dataclass(frozen=True)
class Lexicon:
    """Weighted term counts in toxic and clean texts, with the log-likelihood ratio of one occurrence in each class.

    A term is counted once for each distinct word in a text that matches it.
    """

    terms: SortedHashIndex
    in_toxic: np.ndarray
    in_clean: np.ndarray
    toxic_evidence: float
    clean_evidence: float

    def features(
        self, texts: pa.Array, own_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the hit density, hit variety and length features of each text.

        If ``own_labels`` is given, each text's own contribution to the term counts is excluded (leave-one-out).
        """
        vocab = _Vocabulary.of(texts)
        term_indices = self.terms.find(vocab.terms.ravel()).reshape(vocab.terms.shape)
        hits = np.flatnonzero((term_indices < len(self.terms)).any(axis=0)[vocab.words])
        term_indices = term_indices[:, vocab.words[hits]]
        text_indices = vocab.texts[hits]
        toxic_counts = self.in_toxic[term_indices]
        clean_counts = self.in_clean[term_indices]
        if own_labels is not None:
            toxic_counts = np.maximum(toxic_counts - own_labels[text_indices], 0)
            clean_counts = np.maximum(clean_counts - (1 - own_labels[text_indices]), 0)
        log_odds = (
            PRIOR_LOG_ODDS
            + toxic_counts * self.toxic_evidence
            + clean_counts * self.clean_evidence
        )
        weights = sigmoid(log_odds.max(axis=0))
        n_words = np.bincount(vocab.texts, vocab.counts, len(texts))
        density = np.bincount(
            text_indices, weights * vocab.counts[hits], len(texts)
        ) / (n_words + PADDING_WORDS)
        variety = np.bincount(text_indices, weights, len(texts))
        # Variety and length saturate, so a text much longer than any training example is scored like the longest one.
        length = n_words / (n_words + 4 * PADDING_WORDS)
        return np.column_stack([10 * np.sqrt(density), variety / (variety + 2), length])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is bounded by ``MAX_TERMS``."""

    deobfuscator: Deobfuscator
    lexicon: Lexicon
    calibration: OrdinalModel

    def scores(self, restored: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        if 1 not in self.calibration.grades:
            return np.zeros(len(restored))
        return self.calibration.tails(SparseRows.of(self.lexicon.features(restored)))[
            :, -1
        ]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents that have a ``label`` value in ``labels``, where 0 is clean."""

    def preprocess(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        restored = deobfuscator.restore(texts)
        return restored, _compute_minhashes(restored)

    binary_labels = labels.select(
        "doc_id", (col(label).cast("double") != 0).alias("label")
    )
    sample = sample_labelled_documents(documents, binary_labels, "label", max_examples)
    preprocessed = with_text_columns(
        sample, col("text"), "text string, minhashes array<long>", preprocess
    )
    examples = stage_table(preprocessed, "toxicity-examples").table
    lexicon = _fit_lexicon(_downweight_duplicates(examples))

    def extract_leave_one_out_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = lexicon.features(batch["text"], batch["label"].to_numpy())
            yield pa.record_batch(
                [batch["label"], *features.T], ["label", "density", "variety", "length"]
            )

    schema = "label double, density double, variety double, length double"
    feature_table = (
        examples.select("label", "text")
        .mapInArrow(extract_leave_one_out_features, schema)
        .toArrow()
    )
    train_labels, *features = (column.to_numpy() for column in feature_table.columns)
    calibration = fit_ordinal(
        SparseRows.of(np.column_stack(features)), train_labels, penalty=0.01
    )
    return ToxicityModel(deobfuscator, lexicon, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored``, the full deobfuscated ``text``, and a toxicity ``score`` from 0 to 1, without a shuffle.

    Null and empty texts are scored as having no lexicon hits. A model trained without toxic examples always returns 0,
    and one trained only on toxic examples always returns 1. Existing columns with these two names are overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        restored = model.deobfuscator.restore(texts)
        return restored, model.scores(restored)

    return with_text_columns(
        documents, sanitize_text(), "restored string, score double", score_batch
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    shingles, sizes = compute_shingle_sets(texts, 3)
    signatures = np.zeros((len(texts), N_MINHASHES), np.uint64)
    for seed in range(N_MINHASHES):
        signatures[sizes > 0, seed] = np.minimum.reduceat(
            mix64(shingles + np.uint64(seed)), lengths_to_offsets(sizes)[:-1][sizes > 0]
        )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * N_MINHASHES, signatures.ravel().view(np.int64)
    )


def _downweight_duplicates(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` that sums to about 1 across a text's near-duplicates, so its rare words don't all look toxic."""
    minhashes = examples.select("doc_id", posexplode("minhashes").alias("n", "minhash"))
    bucket_sizes = minhashes.select(
        "doc_id", count("*").over(Window.partitionBy("n", "minhash")).alias("n_sharing")
    )
    weights = bucket_sizes.groupBy("doc_id").agg(
        (1 / median("n_sharing")).alias("weight")
    )
    return examples.join(broadcast(weights), "doc_id").select("label", "weight", "text")


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            vocab = _Vocabulary.of(batch["text"])
            terms, term_ids = np.unique(vocab.terms.ravel(), return_inverse=True)
            weights, labels = batch["weight"].to_numpy(), batch["label"].to_numpy()
            word_counts = [
                np.bincount(vocab.words, (weights * class_mask)[vocab.texts])
                for class_mask in (labels, 1 - labels)
            ]
            term_counts = [
                np.bincount(term_ids, np.tile(sums, len(vocab.terms))).astype(float)
                for sums in word_counts
            ]
            yield pa.record_batch(
                [terms.view(np.int64), *term_counts], ["term", "in_toxic", "in_clean"]
            )

    partial_counts = examples.mapInArrow(
        count_terms, "term long, in_toxic double, in_clean double"
    )
    sums = {name: zeroifnull(F.sum(name)) for name in ("in_toxic", "in_clean")}
    counts = stage_table(
        partial_counts.groupBy("term").agg(*(sums[name].alias(name) for name in sums)),
        "term-counts",
        **sums,
    )
    base_rate = (counts.figures["in_toxic"] + 1) / (sum(counts.figures.values()) + 2)
    lifted_rate = TOXIC_LIFT * base_rate / (TOXIC_LIFT * base_rate + 1 - base_rate)
    toxic_evidence = float(np.log(lifted_rate / base_rate))
    clean_evidence = float(np.log((1 - lifted_rate) / (1 - base_rate)))

    evidence = col("in_toxic") * toxic_evidence + col("in_clean") * clean_evidence
    ranked_terms = counts.table.filter((col("in_toxic") > 1) & (evidence > 0)).orderBy(
        evidence.desc(), "term"
    )
    terms, toxic_counts, clean_counts = (
        column.to_numpy() for column in ranked_terms.limit(MAX_TERMS).toArrow().columns
    )
    order = np.argsort(terms.view(np.uint64))
    padded_counts = (
        np.append(class_counts[order], 0.0)
        for class_counts in (toxic_counts, clean_counts)
    )
    return Lexicon(
        SortedHashIndex(terms.view(np.uint64)[order]),
        *padded_counts,
        toxic_evidence,
        clean_evidence,
    )
