"""Revenue, product and customer analytics that complement the gold reports."""
