"""Test deobfuscation and toxicity scoring of held-out texts. The insults and their obfuscations are synthetic."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotelab.llm.deobfuscation import fit_deobfuscator, build_lattice
from quotelab.llm.queries import read_text_table, toxicity_scores
from quotelab.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    ZipfTextGenerator,
    collect_by_doc_id,
    make_documents_df,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
OBFUSCATIONS = {
    "idiot": [
        "1d10t",
        "!d!ot",
        "i d i o t",
        "I.D.1.O.T",
        "idiiiioooot",
        "id\N{ZERO WIDTH SPACE}iot",
    ],
    "loser": ["1o$3r", "l-o-s-e-r", "looooser", "l000ser"],
    "fool": ["f00l", "foooool", "f o o l", "foo1"],
}


def make_text_with_words(generator, n_words, extra_words):
    words = generator.words(n_words)
    for word in extra_words:
        words.insert(
            2 * generator.random.randrange(len(words) // 2), f"{word} {words[0]}"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    generator = ZipfTextGenerator(15)
    texts = [
        make_text_with_words(
            generator,
            40 + n % 200,
            generator.random.choices([*OBFUSCATIONS], k=3) * (n % 5 == 0),
        )
        for n in range(500)
    ]
    # Duplicates of one toxic text must not cause its benign words to be learned as toxic.
    texts += [f"{texts[0]} bystander onlooker witness"] * 60
    labels = [(n, int(n % 5 == 0 or n >= 500)) for n in range(len(texts))] + [
        (0, 1),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    documents = make_documents_df(spark, [*texts, None])
    return fit_toxicity_model(
        documents, table(spark, labels, LABELS_SCHEMA), fit_deobfuscator(documents)
    )


def test_restores_obfuscated_words_and_preserves_other_text(model):
    expected = {
        f"Ne\nBace, {obfuscation}! Dilo\n": f"ne\nbace, {word}! dilo\n"
        for word in OBFUSCATIONS
        for obfuscation in OBFUSCATIONS[word]
    }
    expected |= {
        text: text for text in ("in 2024, $15 or 1 + 1 = 2!!! a | b, bace$$$ été", "")
    }
    assert model.deobfuscator.restore(pa.array(list(expected))).to_pylist() == list(
        expected.values()
    )


def test_doubled_letters_and_split_words_are_restored_and_score_high(spark, model):
    # These obfuscations are synthetic.
    variants = {
        "idiot": [
            "iddiot",
            "idioot",
            "id iot",
            "idi.ot",
            "id-io-t",
            "1d iot",
            "idd iot",
        ],
        "loser": ["losser", "lloserr", "lo ser", "los_er"],
        "fool": ["ffool", "fo ol", "foo.l"],
    }
    expected = {
        f"ne\nbace, {obfuscation}! dilo": f"ne\nbace, {word}! dilo"
        for word in variants
        for obfuscation in variants[word]
    }
    expected |= {
        text: text
        for text in (
            "fool",
            "bookkeeper",
            "loser,idiot",
            "id\niot",
            "id; iot",
            "id",
            "iot",
            "",
        )
    }
    assert model.deobfuscator.restore(pa.array(list(expected))).to_pylist() == list(
        expected.values()
    )

    generator = ZipfTextGenerator(15)
    texts = [
        make_text_with_words(
            generator,
            100,
            [generator.random.choice(variants[word]) for word in variants],
        )
        for _ in range(20)
    ]
    assert (
        score_toxicity(make_documents_df(spark, texts), model)
        .agg(F.min("score"))
        .first()[0]
        >= 0.7
    )


def test_predicts_next_character_for_every_context_in_multi_script_corpus(spark):
    # Synthetic words: every three-letter prefix, followed by its first letter.
    letters = [*"abcdefghijklmnopqrstuvwxyz", *map(chr, range(0x430, 0x440))]
    words = [
        "".join((*prefix, prefix[0])) for prefix in itertools.product(letters, repeat=3)
    ]
    deobfuscator = fit_deobfuscator(make_documents_df(spark, [" ".join(words)] * 3))
    costs = [
        deobfuscator.advance(deobfuscator.advance(0, word[:3])[0], word[3])[1]
        for word in words
    ]
    assert len(words) > 2**16
    # Each context also ends a word three times, so its next letter gets probability 0.85 * 3 / 7. Trigrams alone give about 1 / 60.
    assert sum(cost < -np.log(0.85 * 3 / 7) for cost in costs) == len(words)


@pytest.mark.parametrize(
    "span", ["1d10t", "b 4 c 3 l o", "k1111l|0", "s.o-t u", "6uuu$$"]
)
def test_viterbi_finds_minimum_cost_path(model, span):
    def score_path(path):
        text = "".join(candidate for candidate, _ in path)
        return (
            sum(channel_cost for _, channel_cost in path)
            + model.deobfuscator.advance(0, text + " ")[1],
            text,
        )

    assert (
        model.deobfuscator.decode(span)
        == min(map(score_path, itertools.product(*build_lattice(span))))[1]
    )


def test_obfuscated_insults_score_high_and_clean_texts_score_low(spark, model):
    generator = ZipfTextGenerator(15)
    obfuscations = sum(OBFUSCATIONS.values(), [])
    generator.random.seed(16)
    toxic_texts = [
        make_text_with_words(generator, 100, generator.random.sample(obfuscations, 3))
        for _ in range(50)
    ]
    clean_texts = [generator.text(n) for n in range(1, 300, 6)] + [
        "bystander onlooker witness",
        None,
        "",
        "x1" * 5000,
    ]
    text_with_toxic_suffix = (
        generator.text(100_000) + " " + " bace ".join(obfuscations * 200)
    )
    texts = [
        *toxic_texts,
        text_with_toxic_suffix,
        *clean_texts,
        generator.text(100_000),
    ]
    predictions = collect_by_doc_id(
        score_toxicity(
            make_documents_df(spark, texts).withColumn("score", lit("old")), model
        )
    )
    assert min(predictions[n].score for n in range(51)) >= 0.7
    assert {
        texts[n]: predictions[n].score
        for n in range(51, len(texts))
        if not 0 <= predictions[n].score < 0.3
    } == {}
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_single_class_or_empty_labels_give_constant_score(spark, labels, score):
    documents = table(spark, [(0, "s0me words")] * 2)
    model = fit_toxicity_model(
        documents,
        table(spark, labels, LABELS_SCHEMA),
        fit_deobfuscator(table(spark, [])),
    )
    assert score_toxicity(documents, model).select("score").collect() == [(score,)] * 2


def test_held_out_f1_score_on_sample_data(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).join(
        read_text_table(spark, sample_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        scored_df.filter("held_out").select("predicted", "toxic").collect()
    ).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.75
