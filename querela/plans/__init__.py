"""The complaint warehouse: star schema, wide table, marts and reports."""
