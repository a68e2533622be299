"""Parameters of the panel build, the date split and the model grid.

Defaults reproduce the published study: four economic series, horizons of
1/3/6/12 months, a 2015-2020 / 2021-2022 / 2023-2025 split and an explicit
grid of eleven boosted-tree candidates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Economic series of the panel, as (delivered series code, panel column name).
DEFAULT_MACRO_SERIES: tuple[tuple[str, str], ...] = (
    ("RATE10Y", "rate10y"),
    ("RATE2Y", "rate2y"),
    ("POLICY", "policy"),
    ("VOLIDX", "volidx"),
)

# Momentum horizons and rolling-volatility windows, in months.
MOMENTUM_HORIZONS: tuple[int, ...] = (1, 3, 6, 12)
VOLATILITY_WINDOWS: tuple[int, ...] = (3, 6, 12)
DRAWDOWN_WINDOW = 12

# Inclusive date ranges of the chronological split.
DEFAULT_SPLITS: tuple[tuple[str, dt.date, dt.date], ...] = (
    ("Train", dt.date(2015, 1, 1), dt.date(2020, 12, 31)),
    ("Validation", dt.date(2021, 1, 1), dt.date(2022, 12, 31)),
    ("Test", dt.date(2023, 1, 1), dt.date(2025, 12, 31)),
)


@dataclass(frozen=True)
class Candidate:
    """One boosted-tree hyperparameter setting; run_id is its grid position."""

    run_id: int
    n_estimators: int
    learning_rate: float
    max_depth: int
    min_samples_leaf: int
    subsample: float = 0.8


# The tuning grid, in grid order: (n_estimators, learning_rate, max_depth, min_samples_leaf).
_GRID_VALUES = (
    (25, 0.01, 1, 20),
    (50, 0.01, 1, 20),
    (100, 0.01, 1, 20),
    (25, 0.02, 1, 30),
    (50, 0.02, 1, 30),
    (100, 0.02, 1, 30),
    (25, 0.01, 2, 30),
    (50, 0.01, 2, 30),
    (100, 0.01, 2, 30),
    (50, 0.03, 1, 50),
    (100, 0.03, 1, 50),
)

DEFAULT_GRID: tuple[Candidate, ...] = tuple(
    Candidate(i + 1, n, lr, d, leaf) for i, (n, lr, d, leaf) in enumerate(_GRID_VALUES)
)

SEED = 42


@dataclass(frozen=True)
class PanelSpec:
    """What the feature panel is built from and how it is split."""

    macro_series: tuple[tuple[str, str], ...] = DEFAULT_MACRO_SERIES
    splits: tuple[tuple[str, dt.date, dt.date], ...] = DEFAULT_SPLITS
    entity_prefix: str = "etf_"
    benchmark_prefix: str = "spy_"
    dummy_prefix: str = "ETF_"
    grid: tuple[Candidate, ...] = field(default=DEFAULT_GRID)
    # Tasks that share the training rows; None derives them from the number of rows. A seed gives the same model only for the same number.
    train_partitions: int | None = None
    # Sectors of the instruments to take, besides the benchmark; None takes every instrument.
    sectors: tuple[str, ...] | None = None
    # Trade dates to take, from the first and before the second; None leaves that end open.
    first_date: dt.date | None = None
    end_date: dt.date | None = None
    # Take only rows that had arrived before this time; None takes all.
    known_before: dt.datetime | None = None

    @property
    def macro_columns(self) -> list[str]:
        return [name for _, name in self.macro_series]

    @property
    def level_columns(self) -> list[str]:
        """Economic levels of the panel: the series and the 10y-2y spread."""
        return self.macro_columns + [SPREAD_COLUMN]

    @property
    def change_columns(self) -> list[str]:
        return [f"{c}_change_1m" for c in self.level_columns]


SPREAD_COLUMN = "yield_spread_10y_2y"
