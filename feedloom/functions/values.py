"""Predicates and normalizers for amounts, currencies and email addresses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substring_index, translate

# An address is local@domain: dot-separated runs of these characters, then two or more dot-separated host labels.
# The quantifiers are possessive, so an address of any length is matched without backtracking.
_LOCAL_RUN = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]++"
_HOST_LABEL = r"(?!-)[A-Za-z0-9-]++(?<!-)"
_EMAIL = rf"\A{_LOCAL_RUN}(?:\.{_LOCAL_RUN})*+@{_HOST_LABEL}(?:\.{_HOST_LABEL})++\z"


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above every number."""
    return F.abs(number) < float("inf")


def is_positive(number: Column) -> Column:
    return (number > 0) & is_finite(number)


def is_currency_code(text: Column) -> Column:
    """Return true for exactly three ASCII letters, ignoring case."""
    return text.rlike(r"\A[A-Za-z]{3}\z")


def is_email(text: Column) -> Column:
    return text.rlike(_EMAIL)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def lower_email_domain(email: Column) -> Column:
    """Lowercase the domain of a well-formed address, preserving the case-sensitive local part."""
    return concat(
        substring_index(email, "@", 1),
        lit("@"),
        ascii_lower(substring_index(email, "@", -1)),
    )
