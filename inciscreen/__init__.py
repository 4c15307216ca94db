"""Screening cosmetic product catalogs against a list of restricted
substances, as PySpark jobs."""

# Saved models and stream state live under folders named for this version,
# so a newer release never resumes from state an older one wrote.
__version__ = "0.2.0"
