"""Column predicates, SQL formulas and array helpers. Nothing here shuffles data or starts a job."""
