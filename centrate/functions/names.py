"""Map parameter names to column names and normalize them for case- and accent-insensitive comparison."""

import hashlib
import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 Supplement to Latin Extended-B, and Latin Extended Additional.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def safe_name(name: str) -> str:
    """Sanitize a name into a short lowercase identifier, with a hash suffix to keep it unique.

    Names in the data can be empty or very long, contain dots and slashes, or differ only in case, which
    makes them unsafe as column or directory names.
    """
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:32].strip("_") or "unnamed"
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def wide_column(parameter: str) -> str:
    """Return the column name used for a parameter in all of this library's wide tables."""
    return safe_name(parameter)


def wide_columns(parameters: Iterable[str]) -> list[str]:
    """Return the wide-table column names for the parameters, preserving order."""
    return [wide_column(parameter) for parameter in parameters]


def tag(parameter: str) -> str:
    """Return a parameter's instrument tag as used in reports, e.g. ``pv03`` for ``PV03_Pressione``."""
    return parameter.partition("_")[0].lower()


def alias_columns_by_tag(parameters: Iterable[str]) -> list[Column]:
    """Return the parameters' wide-table columns, aliased to their instrument tags."""
    return [
        F.col(wide_column(parameter)).alias(tag(parameter)) for parameter in parameters
    ]


def quoted(name: str) -> str:
    """Quote a column name so Spark resolves it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quoted(name))


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, and strip both precomposed and combining accents."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for block in _ACCENTED_BLOCKS
        for code in block
    }
    accented = "".join(
        letter
        for letter, base in base_chars.items()
        if letter != base and letter.islower()
    )
    lowered = F.lower(F.trim(name))
    unaccented = F.regexp_replace(
        F.translate(lowered, accented, "".join(map(base_chars.get, accented))),
        r"\p{M}",
        "",
    )
    is_ascii = F.length(name) == F.octet_length(name)
    return F.when(is_ascii, lowered).otherwise(unaccented)
