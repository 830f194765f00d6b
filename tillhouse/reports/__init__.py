"""The gold reports: the daily revenue summary and the customer ranking."""
