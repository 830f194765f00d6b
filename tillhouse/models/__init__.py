"""Models trained on order data: customer tiers, return risk and revenue trends."""
