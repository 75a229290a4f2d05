"""Helpers for building small test corpora. The vocabulary is synthetic, including the toxic words."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th er an ing ou ea st wh ly ble".split(),
    "de": "sch ung keit ber ö tz pf ein ü ach".split(),
    "fr": "eau eux oi é ment aire è que ç elle".split(),
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "die", "und"],
    "fr": ["le", "les", "et"],
}
TOXIC_WORDS = ["grumblewort", "snarkfiend", "blorp"]


def words(n_words: int, seed, lang: str = "en") -> list[str]:
    rng = Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed, lang: str = "en") -> str:
    return " ".join(words(n_words, seed, lang))


def insert_toxic_words(text: str, seed) -> str:
    rng, tokens = Random(seed), text.split()
    for _ in range(2):
        tokens.insert(rng.randrange(len(tokens) + 1), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        *[(i, text, "en", "web") for i, text in enumerate(texts)]
    )


def collect_by_doc_id(df: DataFrame, column) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def with_extra_columns(df: DataFrame, names) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in names})
