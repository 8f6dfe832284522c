"""Default dates and settings for the predefined queries."""

from dataclasses import replace
from datetime import date

from forecourt.config import PRODUCTION_CONFIG, RunConfig

TODAY = date(2022, 10, 6)
VALUATION_DATE = RunConfig.valuation_date
SEED = RunConfig.seed

# The model's default alpha of 1 shrinks nearly every lasso slope to 0, so curves intended for
# interpretation use weaker regularisation.
CURVE_ALPHA = 0.01

# Production model config for queries that skip the grid search.
NO_SEARCH_CONFIG = replace(PRODUCTION_CONFIG, folds=None)
