"""Table builders, reports, checks, jobs and models, each a function over DataFrames with a runner over raw tables."""
