"""Title normalisation for duplicate detection.

Spark has no Unicode NFKC normalisation or full case folding, and Java's
``\\s`` does not cover every Unicode space, so normalisation is one vectorised
pandas UDF (Arrow batches, no per-row serialisation): NFKC, case folding,
white-space runs collapsed to one space, outer spaces removed.

The UDF's function is built inside :func:`normalise_title`, so it is shipped to
the Python workers by value and they need nothing from this package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalise_title(name: Column) -> Column:
    """Normalised title column; NULL for NULL names and names that normalise to empty text."""

    def normalise(names: pd.Series) -> pd.Series:
        import re
        import unicodedata

        spaces = re.compile(r"\s+")

        def one(text):
            if text is None:
                return None
            folded = unicodedata.normalize("NFKC", text).casefold()
            collapsed = spaces.sub(" ", folded).strip(" ")
            return collapsed or None

        return names.map(one)

    return F.pandas_udf(normalise, StringType())(name)
