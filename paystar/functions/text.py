"""Name and tax id normalization for matching people registered twice.

Accents are folded with ``translate`` over a table built from Unicode
decompositions at import time, then any remaining combining mark is removed,
so the work stays inside the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_table() -> tuple[str, str]:
    """Precomposed characters whose canonical decomposition is one base letter plus marks."""
    src, dst = [], []
    for cp in range(0xC0, 0x2000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_name(col: str | Column) -> Column:
    """Accents removed, upper case, white space runs collapsed, ends trimmed.

    Upper-casing first and folding after gives the same letters and keeps
    ``translate`` on its fast path (its table is built once per task).
    """
    folded = F.translate(F.upper(_c(col)), _FOLD_FROM, _FOLD_TO)
    no_marks = F.regexp_replace(folded, r"\p{M}+", "")
    spaced = F.regexp_replace(no_marks, r"(?U)\s+", " ")
    return F.trim(spaced)


def normalize_tax_id(col: str | Column) -> Column:
    """Tax id with surrounding spaces trimmed; NULL when empty."""
    trimmed = F.trim(_c(col))
    return F.when(trimmed != F.lit(""), trimmed)


def unmasked_tax_id(col: str | Column) -> Column:
    """Trimmed tax id when it is non-empty and carries no mask character."""
    t = normalize_tax_id(col)
    return F.when(~t.contains("*"), t)
