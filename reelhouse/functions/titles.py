"""Title normalisation for cross-platform matching, and the case folding behind it.

Spark has no Unicode normal forms or full case folding, so these are vectorised
(Arrow-batched) pandas UDFs. They run once per movies row or review text, never per rating.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")
# One trailing bracketed tag, such as " [DVD]" or " (Widescreen Edition)", with the spaces before it.
_TRAILING_TAG = re.compile(r"\s*(\[[^\[\]]*\]|\([^()]*\))$")


def fold(text: str) -> str:
    """NFKC form, then full case folding."""
    return unicodedata.normalize("NFKC", text).casefold()


def normalise_title(name: str | None) -> str | None:
    """NFKC form, full case folding, whitespace runs made one space, trimmed,
    one trailing bracketed tag removed, trimmed again."""
    if name is None:
        return None
    text = fold(name)
    text = _SPACES.sub(" ", text).strip()
    return _TRAILING_TAG.sub("", text).strip()


@F.pandas_udf(T.StringType())
def _title_key_udf(names: pd.Series) -> pd.Series:
    return names.map(normalise_title, na_action="ignore")


@F.pandas_udf(T.StringType())
def _folded_udf(texts: pd.Series) -> pd.Series:
    return texts.map(fold, na_action="ignore")


# Ship this module's helpers with the UDF, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def title_key(name: Column | str) -> Column:
    """The matching key of a title; NULL for a NULL title."""
    return _title_key_udf(F.col(name) if isinstance(name, str) else name)


def folded(text: Column) -> Column:
    """A text in NFKC form with its case folded; NULL stays NULL."""
    return _folded_udf(text)
