"""Name cleaning, token encoding and label mapping as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namewatch import CLASS_NAMES

# Token alphabet: 'a'-'z' are tokens 1-26, '0'-'9' 27-36, '.' 37, '-' 38,
# '_' 39; any other character and padding is token 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789.-_"
VOCAB = len(ALPHABET) + 1
MAX_LEN = 100


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(raw: str | Column) -> Column:
    """Clean a raw name to the classifier's character set.

    Characters outside ASCII letters, digits, '.', '-' and '_' are deleted
    *before* lower-casing, so that non-ASCII letters such as the Kelvin sign
    vanish instead of turning into ASCII letters.  Then one trailing dot is
    removed.  NULL becomes the empty string.
    """
    kept = F.regexp_replace(F.coalesce(_col(raw), F.lit("")), r"[^A-Za-z0-9._\-]", "")
    return F.regexp_replace(F.lower(kept), r"\.$", "")


def token_array(clean: str | Column, max_len: int = MAX_LEN) -> Column:
    """Tokens of the first ``max_len`` characters, right-padded with 0.

    Padding with spaces (not in the alphabet, so token 0) avoids both
    ``instr(s, '') = 1`` and ``sequence(1, 0) = [1, 0]``.
    """
    padded = F.rpad(F.substring(_col(clean), 1, max_len), max_len, " ")
    return F.transform(F.split(padded, ""), lambda ch: F.instr(F.lit(ALPHABET), ch))


def seq_len(clean: str | Column, max_len: int = MAX_LEN) -> Column:
    """1-based position of the last real token, at least 1."""
    return F.greatest(F.lit(1), F.least(F.length(_col(clean)), F.lit(max_len)))


def label_id(label: str | Column) -> Column:
    """Exact, case-sensitive class id 0-4, else -1 (NULL included)."""
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return F.coalesce(F.array_position(names, _col(label)).cast("int") - 1, F.lit(-1))


def lenient_label(label: str | Column) -> Column:
    """Label lower-cased and trimmed of surrounding white space."""
    return F.lower(F.regexp_replace(_col(label), r"^\s+|\s+$", ""))
