"""Text cleaning expressions and heading normalisation."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as in Java's and Python's regular expressions (\s): space, tab, LF, CR, FF, VT.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs included), keeping case."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: str | Column) -> Column:
    """Trimmed text, with empty text as NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def normalize_heading(heading: str) -> str:
    """Stable snake-case name for a column heading.

    NFKD-decompose, drop characters outside ASCII, trim, lower-case, turn
    each run of characters outside [0-9a-z] into one '_' and strip the
    outer '_'.  Headings are schema metadata, so this runs on the driver.
    """
    folded = unicodedata.normalize("NFKD", heading).encode("ascii", "ignore").decode("ascii")
    name = re.sub(r"[^0-9a-z]+", "_", folded.strip().lower())
    return name.strip("_")


def snake_case(c: str | Column) -> Column:
    """Column form of :func:`normalize_heading` for ASCII text."""
    lowered = F.lower(trimmed(c))
    return F.regexp_replace(F.regexp_replace(lowered, r"[^0-9a-z]+", "_"), r"^_+|_+$", "")
