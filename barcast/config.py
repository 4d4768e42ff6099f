"""Constants of the forecasting study: horizons, frames, feature order and model presets.

Offsets are counted in rows of one symbol's bar series (trading sessions), never in
calendar days.
"""

from __future__ import annotations

from datetime import date

# Forecast horizons in rows; names as used in lead, label and lag column names.
HORIZONS: dict[str, int] = {
    "daily": 1,
    "weekly": 5,
    "biweekly": 10,
    "monthly": 21,
    "quarterly": 84,
    "annually": 252,
}

# Horizons that get a model (the annual label is computed but never modelled).
MODEL_HORIZONS: tuple[str, ...] = ("daily", "weekly", "biweekly", "monthly", "quarterly")

# Scaled return features: (name, a, b) for -(x - x[t-a]) / x[t-b], x = ln(adj_close).
RETURN_SPECS: tuple[tuple[str, int, int], ...] = (
    ("log_return", 1, 5),
    ("weekly_log_return", 5, 10),
    ("biweekly_log_return", 10, 21),
    ("monthly_log_return", 21, 42),
    ("quarterly_log_return", 84, 84),
    ("annual_log_return", 252, 252),
)

# Log-volume differences: (name, lag rows).
VOLUME_DIFF_SPECS: tuple[tuple[str, int], ...] = (
    ("daily_volume_diff", 1),
    ("weekly_volume_diff", 5),
    ("biweekly_volume_diff", 10),
    ("monthly_volume_diff", 21),
    ("quarterly_volume_diff", 84),
    ("annual_volume_diff", 252),
)

# Trailing frames: (prefix, k) for a frame of the current row and the k rows before it.
FRAMES: tuple[tuple[str, int], ...] = (
    ("weekly", 5),
    ("biweekly", 10),
    ("monthly", 21),
    ("quarterly", 84),
    ("semiannual", 126),
    ("annual", 252),
)

# Two-row mean of the daily scaled return.
DAILY_MEAN_FRAME = 1

STUDY_FIRST_YEAR = 2008
STUDY_LAST_YEAR = 2018

# The broad market index every symbol is joined with.
BROAD_INDEX = "^QCMP"

# Split borders on the per-symbol percent rank.
TRAIN_END_RANK = 0.56
VALID_END_RANK = 0.70

# Point in time used by the as-of jobs, and the cut used to stage incremental deliveries.
AS_OF_DEFAULT = "2012-06-30 00:00:00"
DELIVERY_CUT_DEFAULT = "2015-01-01 00:00:00"

EMBARGO_ROWS = 84
LATE_DELAY_DAYS = 3


def lead_col(h: str) -> str:
    return f"pred_{h}"


def label_col(h: str) -> str:
    return f"dif_{h}"


def lag_label_col(h: str) -> str:
    return f"dif_{h}_lag"


def outcome_col(h: str) -> str:
    return f"outcome_{h}"


LOG_COLS: tuple[str, ...] = ("Log_Adj_Close", "log_open", "log_high", "log_low", "log_volume")
LEAD_COLS: tuple[str, ...] = tuple(lead_col(h) for h in HORIZONS)
LABEL_COLS: tuple[str, ...] = tuple(label_col(h) for h in HORIZONS)
LAG_LABEL_COLS: tuple[str, ...] = tuple(lag_label_col(h) for h in HORIZONS)
RETURN_COLS: tuple[str, ...] = tuple(name for name, _, _ in RETURN_SPECS)
VOLUME_DIFF_COLS: tuple[str, ...] = tuple(name for name, _ in VOLUME_DIFF_SPECS)

RETURN_STAT_COLS: tuple[str, ...] = tuple(
    c for p, _ in FRAMES for c in (f"{p}_mean", f"{p}_std")
) + ("daily_mean",)
VOLUME_STAT_COLS: tuple[str, ...] = tuple(
    c for p, _ in FRAMES for c in (f"{p}_volume_mean", f"{p}_volume_std")
)
# Rolling columns in feature order: per frame mean, std, volume mean, volume std.
ROLLING_FEATURE_COLS: tuple[str, ...] = tuple(
    c for p, _ in FRAMES for c in (f"{p}_mean", f"{p}_std", f"{p}_volume_mean", f"{p}_volume_std")
)

# Backward-looking columns shared by the asset and the index feature tables.
BACKWARD_COLS: tuple[str, ...] = (
    LOG_COLS + RETURN_COLS + VOLUME_DIFF_COLS + ROLLING_FEATURE_COLS + ("daily_mean",)
)

# The 88 model inputs in their fixed order: 47 asset values, then 41 index values.
ASSET_FEATURE_COLS: tuple[str, ...] = (
    ("Log_Adj_Close",)
    + LAG_LABEL_COLS
    + ("log_open", "log_high", "log_low")
    + RETURN_COLS
    + VOLUME_DIFF_COLS
    + ROLLING_FEATURE_COLS
    + ("daily_mean",)
)
INDEX_SUFFIX = "_sp"
INDEX_BASE_COLS: tuple[str, ...] = (
    ("Log_Adj_Close", "log_open", "log_high", "log_low")
    + RETURN_COLS
    + VOLUME_DIFF_COLS
    + ROLLING_FEATURE_COLS
    + ("daily_mean",)
)
INDEX_FEATURE_COLS: tuple[str, ...] = tuple(c + INDEX_SUFFIX for c in INDEX_BASE_COLS)
FEATURE_COLS: tuple[str, ...] = ASSET_FEATURE_COLS + INDEX_FEATURE_COLS

# Columns of the index feature table, in output order.
INDEX_TABLE_COLS: tuple[str, ...] = tuple(
    c + INDEX_SUFFIX
    for c in (
        ("Log_Adj_Close", "log_open", "log_high", "log_low", "log_volume")
        + RETURN_COLS
        + VOLUME_DIFF_COLS
        + ROLLING_FEATURE_COLS
        + ("daily_mean",)
    )
)

# Chosen forest settings per horizon: (maximum depth, number of trees).
FOREST_PRESETS: dict[str, tuple[int, int]] = {
    "daily": (11, 6),
    "weekly": (8, 5),
    "biweekly": (6, 9),
    "monthly": (4, 10),
    "quarterly": (3, 7),
}

# Depth grids of the tuning sweeps, with the tree count held during the depth sweep.
DEPTH_GRIDS: dict[str, tuple[int, ...]] = {
    "daily": tuple(range(3, 13)),
    "weekly": tuple(range(3, 13)),
    "biweekly": tuple(range(1, 11)),
    "monthly": tuple(range(1, 11)),
    "quarterly": tuple(range(1, 11)),
}
DEPTH_SWEEP_TREES: dict[str, int] = {
    "daily": 20,
    "weekly": 10,
    "biweekly": 20,
    "monthly": 12,
    "quarterly": 14,
}
# Tree-count grids, with the depth held during the tree sweep.
TREE_GRIDS: dict[str, tuple[int, ...]] = {
    "daily": tuple(range(1, 11)),
    "weekly": tuple(range(3, 13)),
    "biweekly": tuple(range(3, 13)),
    "monthly": tuple(range(5, 15)),
    "quarterly": tuple(range(3, 13)),
}
TREE_SWEEP_DEPTH: dict[str, int] = {
    "daily": 11,
    "weekly": 8,
    "biweekly": 6,
    "monthly": 4,
    "quarterly": 3,
}

FOREST_SEED = 42


def study_bounds(first_year: int = STUDY_FIRST_YEAR, last_year: int = STUDY_LAST_YEAR) -> tuple[date, date]:
    """Inclusive first day and exclusive end day of a range of years."""
    return date(first_year, 1, 1), date(last_year + 1, 1, 1)
