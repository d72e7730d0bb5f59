"""Column-level functions: text typing, calendar fields and money arithmetic."""
