"""Column expressions shared by the operators (all JVM-side)."""

from namewatch.functions.names import (
    ALPHABET,
    MAX_LEN,
    clean_name,
    label_id,
    lenient_label,
    seq_len,
    token_array,
)

__all__ = [
    "ALPHABET",
    "MAX_LEN",
    "clean_name",
    "label_id",
    "lenient_label",
    "seq_len",
    "token_array",
]
