"""Generic DataFrame operators: keys, lookups, quality rules and integrity checks."""
