"""bidsift: procurement-bid analytics on Spark DataFrames.

Stored tender pages become listings, buyers and vendor evaluations; those become
one vendor record per offer, which are cleaned, flagged and summarised.  Every
stage is a DataFrame-in, DataFrame-out operator so that jobs compose with
``DataFrame.transform`` and Catalyst plans them end to end.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
