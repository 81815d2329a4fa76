"""Text expressions: whitespace stripping, first-delimiter splits, header names,
accent folding and word splitting."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing Unicode whitespace (tabs and no-break spaces included,
# which Spark's trim would keep).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding whitespace of any kind; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def split_first(col: Column, delimiter: str) -> tuple[Column, Column]:
    """Split at the first ``delimiter``: (text before, text after).

    Without the delimiter both parts are the whole value; NULL gives NULL.
    ``delimiter`` is matched literally.
    """
    parts = F.split(col, _regex_literal(delimiter), 2)
    return F.element_at(parts, 1), F.element_at(parts, -1)


def _regex_literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def header_name(col: Column) -> Column:
    """Turn a raw export header into a snake_case column name.

    Steps, in order: strip whitespace, lower-case, ' ' and '-' to '_', then one
    left-to-right pass replacing '___' by '_', then one pass replacing '__' by
    '_', then drop everything outside a-z, 0-9 and '_'. The single passes mean
    'A & B' keeps a double underscore ('a__b').
    """
    name = F.lower(strip_ws(col))
    name = F.replace(name, F.lit(" "), F.lit("_"))
    name = F.replace(name, F.lit("-"), F.lit("_"))
    name = F.replace(name, F.lit("___"), F.lit("_"))
    name = F.replace(name, F.lit("__"), F.lit("_"))
    return F.regexp_replace(name, "[^a-z0-9_]", "")


def header_name_py(raw: str) -> str:
    """Python twin of :func:`header_name`, for renaming DataFrame columns."""
    import re
    name = raw.strip().lower().replace(" ", "_").replace("-", "_")
    name = name.replace("___", "_").replace("__", "_")
    return re.sub(r"[^a-z0-9_]", "", name)


def fold_accents_py(text: str | None) -> str:
    """NFKD-decompose and drop every non-ASCII character; None becomes 'nan'.

    'Entrée' -> 'Entree', 'Straße' -> 'Strae'. Case and spaces are kept.
    """
    if text is None:
        text = "nan"
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def fold_accents_udf(values: pd.Series) -> pd.Series:
    """Arrow-batched :func:`fold_accents_py`; pure-ASCII values pass through untouched."""
    out = values.astype(object).where(values.notna(), "nan")
    needs = out.map(lambda s: not s.isascii())
    if needs.any():
        out = out.copy()
        out[needs] = out[needs].map(fold_accents_py)
    return out


def is_ascii(col: Column) -> Column:
    """True when the text has only ASCII characters."""
    return ~col.rlike("[^\\x00-\\x7F]")


def words(col: Column) -> Column:
    """Maximal runs of Unicode letters and digits, as an array (empty strings removed)."""
    return F.filter(F.split(col, "[^\\p{L}\\p{N}]+"), lambda w: w != "")
