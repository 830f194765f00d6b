"""Domain codes and value ranges shared by the generator, the validation rules and the reports."""

# Order statuses. Only completed orders count as revenue.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
RETURNED = "RETURNED"
PENDING = "PENDING"
STATUSES = (COMPLETED, CANCELLED, RETURNED, PENDING)

# Sales regions ("NA" is North America, not a missing value), channels, payment methods, product categories.
REGIONS = ("NA", "EU", "APAC", "LATAM", "MEA")
CHANNELS = ("web", "mobile_app", "marketplace", "store")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "upi", "cod")
CATEGORIES = (
    "Electronics",
    "Apparel",
    "Home",
    "Grocery",
    "Sports",
    "Books",
    "Toys",
    "Beauty",
    "Automotive",
    "Garden",
)

# Expected value ranges for an order (inclusive).
QUANTITY_RANGE = (1, 5)
UNIT_PRICE_RANGE = (5.0, 505.0)
DISCOUNT_RANGE = (0.0, 0.3)
