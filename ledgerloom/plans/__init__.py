"""Table builders of the warehouse: typed feed, normalized store, calendar and star schema."""
