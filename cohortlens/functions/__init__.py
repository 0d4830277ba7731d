"""Column expressions shared by the operators."""

from cohortlens.functions.metadata import (
    BASELINE,
    NON_RESPONDER,
    ON_TREATMENT,
    RESPONDER,
    RESPONSE_LABELS,
    field_value,
    first_available,
    map_response,
    normalize_timepoint,
    sample_key,
)
from cohortlens.functions.numeric import abs_difference, cell_value, coerce_numeric, ln1p, log2p1
from cohortlens.functions.soft import soft_fields
from cohortlens.functions.text import WHITESPACE, clean_identifier, normalize_text, strip_ws

__all__ = [
    "BASELINE",
    "NON_RESPONDER",
    "ON_TREATMENT",
    "RESPONDER",
    "RESPONSE_LABELS",
    "WHITESPACE",
    "abs_difference",
    "cell_value",
    "clean_identifier",
    "coerce_numeric",
    "field_value",
    "first_available",
    "ln1p",
    "log2p1",
    "map_response",
    "normalize_text",
    "normalize_timepoint",
    "sample_key",
    "soft_fields",
    "strip_ws",
]
