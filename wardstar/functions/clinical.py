"""Business rules for mapping hospitals to regions, classifying measures and deriving indicators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# US Census regions by state code. Any other value, including null, defaults to West.
REGION_STATES = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT".split(),
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI".split(),
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV".split(),
}
FALLBACK_REGION = "West"

# Measure categories by keywords in the measure name, in order of precedence.
READMISSION = "Readmission"
INFECTION = "Infection"
CATEGORY_KEYWORDS = {
    READMISSION: ["readmission"],
    INFECTION: ["infection", "cauti", "clabsi"],
    "Mortality": ["mortality", "death"],
    "Complication": ["complication"],
}
FALLBACK_CATEGORY = "Other"


def region_of(
    state: Column,
    regions: Mapping[str, Sequence[str]] = REGION_STATES,
    fallback: str = FALLBACK_REGION,
) -> Column:
    """Map a state code to its region by exact match, defaulting to ``fallback``."""
    matches = [F.when(state.isin(*codes), region) for region, codes in regions.items()]
    return F.coalesce(*matches, F.lit(fallback))


def category_of(
    measure_name: Column,
    categories: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    fallback: str = FALLBACK_CATEGORY,
) -> Column:
    """Return the first category with a keyword that is a substring of the lowercased name."""
    lowercase_name = F.lower(measure_name)
    matches = [
        F.when(lowercase_name.contains(keyword), category)
        for category, keywords in categories.items()
        for keyword in keywords
    ]
    return F.coalesce(*matches, F.lit(fallback))


def is_cauti_measure(measure_name: Column) -> Column:
    """Check for a catheter infection (CAUTI) measure by substring match, as in ``category_of``."""
    return F.lower(measure_name).contains("cauti")


def indicator_flags() -> list[Column]:
    """Derive the flags required by ``indicator_columns`` from the measure dimension."""
    return [
        (F.col("category") == READMISSION).alias("is_readmission"),
        is_cauti_measure(F.col("measure_name")).alias("is_cauti"),
    ]


def indicator_columns(score: Column) -> dict[str, Column]:
    """Return the fact columns derived from a score. Readmission scores are percentages."""
    return {
        "readmission_rate": F.when(F.col("is_readmission"), score / 100),
        "cauti_index": F.when(F.col("is_cauti"), score),
    }
