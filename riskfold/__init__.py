"""riskfold: credit-default analytics on Spark.

The package folds loan applications and their credit histories into
per-applicant features, profiles the applicant population, selects
features, trains and scores boosted-tree default models, explains scores
with exact tree Shapley values and validates and scores JSON requests in
batch or as a stream.  Every job is a function from DataFrames to a
DataFrame; anything learned is fitted once, saved and applied unchanged.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
