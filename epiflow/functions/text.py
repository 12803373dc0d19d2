"""Unicode text helpers that Spark has no built-in for.

Spark can lower-case and trim, but not apply Unicode NFC composition, so location keys are
normalized in an Arrow-batched pandas UDF. Callers apply it to distinct names only, after an
aggregation, so the Python work grows with the number of spellings, not with the rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_key_normalizer():
    # Built in a closure so the function travels to Python workers by value and the
    # workers need nothing beyond the standard library and pandas.
    import unicodedata

    def normalize_batch(names: pd.Series) -> pd.Series:
        return names.map(
            lambda v: unicodedata.normalize("NFC", v.strip()).lower(), na_action="ignore"
        )

    return F.pandas_udf(normalize_batch, T.StringType())


_normalize_batch = _make_key_normalizer()


def location_key(name: Column | str) -> Column:
    """Strip surrounding white space, compose to NFC and lower-case a location name."""
    return _normalize_batch(F.col(name) if isinstance(name, str) else name)
