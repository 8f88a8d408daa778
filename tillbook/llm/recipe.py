"""Target mixture for the training corpus, weighted by domain, then language, then source."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.mixing import Level, Mixture, lookup_or_default

# Curated sources by domain. All other sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.2, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02


def domain() -> Column:
    """Map a document's `source` to its domain."""
    source_to_domain = {
        source: name for name, sources in DOMAIN_SOURCES.items() for source in sources
    }
    return lookup_or_default(F.col("source"), source_to_domain, "web")


def training_mixture() -> Mixture:
    """Build the training mixture: 80% of corpus tokens, up to two epochs, equal source weights."""
    levels = (
        Level(domain(), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    )
    return Mixture(levels, budget_share=0.8, max_epochs=2)
