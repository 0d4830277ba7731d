"""Expressions that turn a sample's metadata fields into labels and join keys.

A sample's fields are held as an ``ARRAY<STRUCT<field STRING, value STRING>>``
(see :func:`cohortlens.functions.soft.soft_fields`). The per-study rules say
which fields to read, in which order, and how to map their values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import normalize_text

BASELINE = "baseline"
ON_TREATMENT = "on-treatment"
RESPONDER = "responder"
NON_RESPONDER = "non_responder"
RESPONSE_LABELS = (RESPONDER, NON_RESPONDER)

# Suffix of a sample's matrix column for each keyed timepoint.
KEY_TOKENS = {BASELINE: "baseline", ON_TREATMENT: "OnTx"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_value(fields: Column | str, name: Column | str) -> Column:
    """Raw value of the field called ``name``; null when the record lacks it."""
    name_c = F.lit(name) if isinstance(name, str) else name
    return F.get(F.filter(_col(fields), lambda f: f["field"] == name_c), 0)["value"]


def first_in_body(body: Column | str, characteristics: Column, names: Column | str) -> Column:
    """Like :func:`first_available`, reading the listed fields straight from the record body."""
    from cohortlens.functions.soft import lookup_field

    candidates = F.transform(_col(names), lambda n: normalize_text(lookup_field(body, characteristics, n)))
    return F.get(F.filter(candidates, lambda v: v.isNotNull()), 0)


def first_available(fields: Column | str, names: Column | str) -> Column:
    """Stripped value of the first listed field that is present and not blank.

    Fields missing from the record are skipped; an empty or null list gives null.
    """
    candidates = F.transform(_col(names), lambda n: normalize_text(field_value(fields, n)))
    return F.get(F.filter(candidates, lambda v: v.isNotNull()), 0)


def map_response(raw: Column | str, mapping: Column | str) -> Column:
    """Label of the first mapping entry whose raw text equals ``raw`` exactly.

    Matching is case-sensitive and never by substring; unmapped gives null.
    """
    raw_c = _col(raw)
    return F.get(F.filter(_col(mapping), lambda e: e["raw"] == raw_c), 0)["label"]


def normalize_timepoint(raw: Column | str, baseline_values: Column | str) -> Column:
    """``baseline`` for a configured baseline value; any other value passes through."""
    raw_c = _col(raw)
    return F.when(F.array_contains(_col(baseline_values), raw_c), F.lit(BASELINE)).otherwise(raw_c)


def sample_key(patient_label: Column | str, timepoint: Column | str) -> Column:
    """Matrix column name of a sample: ``<patient>.baseline`` or ``<patient>.OnTx``.

    Null for any other timepoint or a null patient label (``concat`` keeps nulls).
    """
    tp = _col(timepoint)
    token = F.when(tp == BASELINE, F.lit(KEY_TOKENS[BASELINE])).when(
        tp == ON_TREATMENT, F.lit(KEY_TOKENS[ON_TREATMENT])
    )
    return F.concat(_col(patient_label), F.lit("."), token)
