"""Ratings analytics and recommendation on Spark DataFrames.

The package turns raw rating logs into a current ratings table, profiles it,
splits it for evaluation, fits baseline, neighbourhood and factorisation
recommenders, and scores them.  Every operator takes and returns DataFrames;
the plans in ``sparkrec.plans`` wire them to the six input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
