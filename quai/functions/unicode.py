"""Unicode normalisation, which Spark SQL has no built-in for.

Arrow-batched pandas UDFs; callers apply them after reducing the data to
distinct values or current versions, so Python sees each text once.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc(s):
    return None if s is None else unicodedata.normalize("NFC", s)


def _fold(s):
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).lower()


def fold_text(s: str) -> str:
    """Accent- and case-insensitive form of a plain string (NFD, marks dropped, lower case)."""
    return _fold(s)


def _name_key(s):
    return None if s is None else unicodedata.normalize("NFC", s).lower().strip()


@F.pandas_udf(T.StringType())
def name_key(texts: pd.Series) -> pd.Series:
    """NFC form, Unicode default lower case, surrounding white space removed."""
    return texts.map(_name_key)


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form."""
    return texts.map(_nfc)


@F.pandas_udf(T.StringType())
def fold_accents(texts: pd.Series) -> pd.Series:
    """NFD, combining marks removed, lower-cased."""
    return texts.map(_fold)
