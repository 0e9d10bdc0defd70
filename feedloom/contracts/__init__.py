"""Data contracts: the record schema and validation rules for each product."""

from feedloom.contracts.model import Contract, Field, Product, Rule
from feedloom.contracts.products import (
    CUSTOMER,
    CUSTOMERS,
    ENRICHED,
    ORDER,
    ORDERS,
    PRODUCTS,
    STATUSES,
    TIERS,
)

__all__ = [
    "CUSTOMER",
    "CUSTOMERS",
    "ENRICHED",
    "ORDER",
    "ORDERS",
    "PRODUCTS",
    "STATUSES",
    "TIERS",
    "Contract",
    "Field",
    "Product",
    "Rule",
]
