"""The built-in products: orders, customers and the enriched record that joins them."""

from __future__ import annotations

from pyspark.sql.functions import length

from feedloom.contracts.model import Contract, Field, Product, Rule
from feedloom.functions.values import is_positive

# Order statuses in lifecycle order, and customer tiers from lowest to highest.
STATUSES = ("CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED")
TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")

# Wire formats of the three record types.
ORDER = Contract(
    (
        Field("orderId", "order_id"),
        Field("customerId", "customer_id"),
        Field("amount", "amount", "number", greater_than=0.0),
        Field("currency", "currency", exact_length=3, upper_case=True),
        Field("status", "status", allowed=STATUSES),
        Field("createdAt", "created_at", "timestamp"),
    )
)
CUSTOMER = Contract(
    (
        Field("customerId", "customer_id"),
        Field("name", "full_name"),
        Field("email", "email", "email"),
        Field("tier", "tier", allowed=TIERS),
        Field("createdAt", "created_at", "timestamp"),
    )
)
ENRICHED = Contract(
    (
        Field("order", "order_rec", "object", fields=ORDER.fields),
        Field("customerTier", "customer_tier"),
        Field("enrichedAt", "enriched_at", "timestamp"),
    )
)

# Topic names and error messages are a public interface: consumers subscribe to the topics, alerts match the messages.
ORDERS = Product(
    name="orders",
    topic_in="orders.input",
    topic_out="orders.enriched",
    contract=ORDER,
    rules=(
        Rule("amount_positive", "amount", is_positive, "amount must be > 0, got %s"),
        Rule(
            "currency_length",
            "currency",
            lambda code: length(code) == 3,
            "currency must be 3-letter ISO, got %s",
        ),
        Rule(
            "status_required",
            "status",
            lambda status: status != "",
            "status is required",
        ),
        Rule(
            "status_enum",
            "status",
            lambda status: status.isin(*STATUSES),
            "unknown status: %s",
        ),
    ),
    error_prefix="Invalid order: ",
)
CUSTOMERS = Product(
    name="customers",
    topic_in="customers.input",
    topic_out="customers.enriched",
    contract=CUSTOMER,
    rules=(
        Rule(
            "email_has_at",
            "email",
            lambda email: email.contains("@"),
            "invalid email: %s",
        ),
        Rule("tier_enum", "tier", lambda tier: tier.isin(*TIERS), "invalid tier: %s"),
    ),
    error_prefix="Invalid customer payload: ",
)

PRODUCTS = {product.name: product for product in (ORDERS, CUSTOMERS)}
