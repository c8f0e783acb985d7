"""Generic DataFrame transformations, parameterized by columns and rules, with no taxi-specific logic."""
