"""Helpers for building small corpora for the text operator tests. All words and texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu va".split()


class ZipfTextGenerator:
    """Generate random text whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int, syllables=SYLLABLES, n_words: int = 4000) -> None:
        self.random = random.Random(seed)
        words = (
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))
            for _ in range(2 * n_words)
        )
        self.vocabulary = list(dict.fromkeys(words))[:n_words]
        self._weights = [1 / rank for rank in range(1, len(self.vocabulary) + 1)]

    def words(self, n: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=n)

    def text(self, n: int) -> str:
        return " ".join(self.words(n))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with `n_edits` random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(n_edits):
            index = self.random.randrange(len(words))
            new_word = self.random.choice(self.vocabulary)
            words[index : index + 1] = self.random.choice(
                [
                    [new_word],
                    [words[index], new_word],
                    [] if len(words) > 1 else [new_word],
                ]
            )
        return " ".join(words)


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a checkpointed DataFrame, so that later scans stay in the JVM and start no Python worker."""
    return spark.createDataFrame(rows, schema).repartition(3).checkpoint()


def make_documents_df(spark, texts) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
