"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text made up only of characters in these ranges (Latin and basic Cyrillic) is unchanged by NFC normalisation.
_MAY_CHANGE_UNDER_NFC = r"[^\x{0000}-\x{02FF}\x{0400}-\x{0482}]"


def to_nfc(text: Column) -> Column:
    """Normalise text to Unicode NFC using Spark's bundled ICU library, skipping text that cannot change."""
    normalised = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(text.rlike(_MAY_CHANGE_UNDER_NFC), normalised).otherwise(text)


def blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)
