"""Text cleaning expressions."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(col: Column | str) -> Column:
    """Lower-case only the ASCII letters A-Z; accented capitals such as 'É' are kept.

    This is the folding the store's reports have always used, so 'MÉXICO' becomes
    'mÉxico' rather than 'méxico'.  It is a plain ``translate``, so it stays in
    whole-stage codegen.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def clean_with_aliases(col: Column | str, aliases: Mapping[str, str]) -> Column:
    """ASCII-lower-case a value, then replace exact alias spellings by their clean name.

    Nothing is trimmed; NULL stays NULL; values that are not aliases stay lower-cased.
    """
    folded = ascii_lower(col)
    out = folded
    for alias, clean in aliases.items():
        out = F.when(folded == F.lit(alias), F.lit(clean)).otherwise(out)
    return out
