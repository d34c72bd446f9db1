"""Column names and model settings shared by training, serving and reports."""

from __future__ import annotations

from dataclasses import dataclass, field

# Category attributes of a user, in feature-vector order.
CATEGORY_COLUMNS = (
    "ip_country",
    "device_country",
    "device_language",
    "platform",
    "platform_store",
    "smartphone_brand",
    "child_smartphone_brand",
)

# What a missing category counts as.
UNKNOWN = "Unknown"

# Integer attributes appended after the one-hot blocks.
INTEGER_FEATURES = ("is_organic", "child_age")

# The nine fields a registration must carry, in payload-validation order.
REGISTRATION_FIELDS = (
    "ip_country",
    "device_country",
    "device_language",
    "platform",
    "platform_store",
    "smartphone_brand",
    "is_organic",
    "child_age",
    "child_smartphone_brand",
)

# Optional product features: label name -> usage counter in the training table.
FUNCTION_LABELS = {
    "function_map": "zones_place_create_cnt",
    "function_ignore_sound": "noise_sent_cnt",
    "function_listen_sound": "listen_live_cnt",
    "function_detailed_routes": "open_function_history_cnt",
    "function_sos_signal": "sos_push_cnt",
    "function_invite_second_parent": "invite_second_parent_cnt",
}

PRICE_TARGET = "total_payments_usd"
DURATION_TARGET = "subscription_days_amount"

# Numeric training columns that are filled with means.
NUMERIC_COLUMNS = (
    "is_organic",
    "child_age",
    PRICE_TARGET,
    DURATION_TARGET,
) + tuple(FUNCTION_LABELS.values())

# Regression heads: target column -> prediction column.
REGRESSION_HEADS = {
    PRICE_TARGET: "predicted_cost",
    DURATION_TARGET: "predicted_subscription",
}

FUNCTION_PREDICTIONS = tuple(f"predicted_{name}" for name in FUNCTION_LABELS)
PREDICTION_COLUMNS = ("predicted_cost", "predicted_subscription") + FUNCTION_PREDICTIONS

ID_COLUMN = "user_id"


@dataclass(frozen=True)
class TreeSettings:
    """Gradient-boosted tree settings for one family of heads."""

    max_iter: int = 50
    max_depth: int = 6
    step_size: float = 0.1
    subsampling_rate: float = 0.8
    min_instances_per_node: int = 5
    min_info_gain: float = 0.1
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class OfferSpec:
    """Everything that defines an offer model: features, targets and heads."""

    id_column: str = ID_COLUMN
    categories: tuple = CATEGORY_COLUMNS
    integers: tuple = INTEGER_FEATURES
    regression_heads: dict = field(default_factory=lambda: dict(REGRESSION_HEADS))
    labels: dict = field(default_factory=lambda: dict(FUNCTION_LABELS))
    regressor: TreeSettings = TreeSettings(max_depth=6)
    classifier: TreeSettings = TreeSettings(max_depth=5)
    #: Settings of single heads, by target or label, in place of those above.
    tuned: dict = field(default_factory=dict)

    def settings(self, target: str) -> TreeSettings:
        """The tree settings of one head."""
        return self.tuned.get(target, self.regressor if target in self.regression_heads else self.classifier)

    def feature_columns(self) -> tuple:
        return tuple(self.categories) + tuple(self.integers)

    def check(self) -> None:
        """Reject a spec whose features would leak a target or a usage counter."""
        leaks = set(self.feature_columns()) & (
            set(self.regression_heads) | set(self.labels.values()) | set(self.labels)
        )
        if leaks:
            raise ValueError(f"targets or counters used as features: {sorted(leaks)}")


DEFAULT_SPEC = OfferSpec()
