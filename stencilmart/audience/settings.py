"""Configuration and model coefficients for a scoring run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from stencilmart.functions.dates import days_before, in_lookback
from stencilmart.plans.parameters import parse_number, read_parameters, write_parameters
from stencilmart.sources.folders import latest_version_path, publish_version

# Coefficients of the default purchase propensity model.
INTERCEPT = -4.672413907
WEIGHTS = {
    "browse_ranks": 5.272812141,
    "bid_ranks": -1.578197335,
    "browse_top5": 4.756467787,
    "bid_top5": 5.007209337,
}
FEATURES = tuple(WEIGHTS)

TOP_RANKS = 5
MAX_RANK_LIMIT = 63

_MODEL_FILE = "coefficients.tsv"


@dataclass(frozen=True)
class Model:
    """A logistic regression model over :data:`FEATURES`."""

    intercept: float = INTERCEPT
    weights: Mapping[str, float] = field(default_factory=WEIGHTS.copy)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Publish the coefficients to ``model_dir`` as a parameter file, replacing earlier ones."""
        with publish_version(spark, model_dir) as version_dir:
            coefficients = {"intercept": self.intercept, **self.weights}
            write_parameters(spark, f"{version_dir}/{_MODEL_FILE}", coefficients)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Model:
        """Load the latest model version from ``model_dir``."""
        parsers = dict.fromkeys(("intercept", *FEATURES), parse_number)
        coefficients = read_parameters(
            spark, f"{latest_version_path(spark, model_dir)}/{_MODEL_FILE}", parsers
        )
        return cls(
            coefficients["intercept"],
            {feature: coefficients[feature] for feature in FEATURES},
        )


@dataclass(frozen=True)
class Settings:
    """The run date, sites, lookback windows and model for a scoring run.

    Windows end the day before the run date. The methods return row filters as SQL predicates.
    """

    run_date: date
    sites: tuple[int, ...] = (0, 100)
    browse_days: int = 10
    bid_days: int = 90
    purchase_days: int = 28
    max_rank: int = 20
    model: Model = field(default_factory=Model)

    def __post_init__(self) -> None:
        if not self.sites:
            raise ValueError("a run needs at least one site")
        if min(self.browse_days, self.bid_days, self.purchase_days) < 1:
            raise ValueError("every window needs at least one day")
        if not 1 <= self.max_rank <= MAX_RANK_LIMIT:
            raise ValueError(f"max_rank must lie between 1 and {MAX_RANK_LIMIT}")

    def on_site(self) -> str:
        """Return a predicate for rows from the configured sites."""
        return f"site IN ({', '.join(f'{site:d}' for site in self.sites)})"

    def in_browse_window(self) -> str:
        """Return a predicate for browses within the lookback window, regardless of site."""
        return in_lookback("browse_date", self.run_date, self.browse_days)

    def counts_browse(self) -> str:
        """Return a predicate for browses on the configured sites within the lookback window."""
        return f"{self.on_site()} AND {self.in_browse_window()}"

    def counts_listing(self) -> str:
        """Return a predicate for on-site listings ending at most a day before the bid window."""
        return f"{self.on_site()} AND end_date >= {days_before(self.run_date, self.bid_days + 1)}"

    def counts_bid(self) -> str:
        """Return a predicate for recent bids whose own site and end date pass listing filters."""
        in_window = in_lookback("bid_date", self.run_date, self.bid_days)
        return f"{self.counts_listing()} AND {in_window}"

    def counts_purchase(self) -> str:
        """Return a predicate for purchases that qualify a user as a recent buyer."""
        in_window = in_lookback("purchase_date", self.run_date, self.purchase_days)
        return f"{self.on_site()} AND {in_window}"


DEFAULT_SETTINGS = Settings(date(2025, 5, 1))
"""Settings used by the predefined queries: the home market on 1 May 2025."""
