"""The default training recipe: the source-to-domain mapping and the domain and language weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.mixing import MixtureLevel, Mixture

# Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.25, "books": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02
CORPUS_SHARE = 0.8
MAX_EPOCHS = 2


def source_to_domain(source_col: str) -> Column:
    """Map each source in ``source_col`` to its domain."""
    cases = [
        F.when(F.col(source_col).isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*cases, F.lit("web"))


def training_mixture(docs: DataFrame, seed: int = 0) -> Mixture:
    """Mix documents by domain, then by ``lang``, then evenly by ``source``."""
    levels = [
        MixtureLevel(source_to_domain("source"), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(
        docs, levels, corpus_share=CORPUS_SHARE, max_epochs=MAX_EPOCHS, seed=seed
    )
