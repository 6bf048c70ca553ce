"""Firm-specific settings loaded from a TOML file. Omitted keys use their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from brickledger.errors import InputError
from brickledger.policy import (
    DEFAULT_THRESHOLDS,
    HOLDOUT_START,
    REPORTING_YEAR,
    Thresholds,
)
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations


@dataclass(frozen=True)
class Settings:
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    expectations: Expectations = DEFAULT_EXPECTATIONS
    # Maps file name (without .csv) to table name for CSV exports not named after their table.
    table_names: Mapping[str, str] = field(default_factory=dict)
    # Whether a CSV value that cannot be cast to its column type fails jobs that do not report it.
    strict_values: bool = True
    reporting_year: int = REPORTING_YEAR
    holdout_start: date = HOLDOUT_START


DEFAULT_SETTINGS = Settings()


def read_settings(path: str) -> Settings:
    """Load settings from a TOML file.

    The expected month range and holdout start date are derived from ``reporting_year`` unless
    set explicitly.
    """
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file, parse_float=Decimal)
        thresholds = Thresholds(**config.pop("thresholds", {}))
        year = config.get("reporting_year", REPORTING_YEAR)
        month_range = {"first_month": date(year, 1, 1), "last_month": date(year, 12, 1)}
        expectations = Expectations(**month_range | config.pop("expectations", {}))
        config.setdefault("holdout_start", HOLDOUT_START.replace(year=year))
        return Settings(thresholds, expectations, **config)
    except (OSError, TypeError, ValueError) as error:
        raise InputError(f"Cannot use the settings in {path}: {error}") from error
