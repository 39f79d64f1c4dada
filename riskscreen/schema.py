"""Column roles, form domains and fixed texts of the screening data model."""

from __future__ import annotations

from dataclasses import dataclass, field

IDENTIFIER = "patient_id"
TARGET = "heart_attack_risk"
LABEL = "label"
PAIR = "blood_pressure"
PAIR_PARTS = ("systolic_bp", "diastolic_bp")

# Numeric feature role, in feature order (the pair's two parts come last).
NUMERIC_FEATURES = (
    "age",
    "cholesterol",
    "heart_rate",
    "exercise_hours_per_week",
    "stress_level",
    "sedentary_hours_per_day",
    "income",
    "bmi",
    "triglycerides",
    "physical_activity_days_per_week",
    "sleep_hours_per_day",
    "systolic_bp",
    "diastolic_bp",
)

# 0/1 flag role, in feature order.
BINARY_FEATURES = (
    "diabetes",
    "family_history",
    "smoking",
    "obesity",
    "alcohol_consumption",
    "previous_heart_problems",
    "medication_use",
)

# Categorical role, in feature order.
CATEGORICAL_FEATURES = ("sex", "diet", "country", "continent", "hemisphere")

# The 24 inputs a scoring request must carry, in request order.
SCORING_INPUTS = (
    "age",
    "sex",
    "cholesterol",
    "blood_pressure",
    "heart_rate",
    "diabetes",
    "family_history",
    "smoking",
    "obesity",
    "alcohol_consumption",
    "exercise_hours_per_week",
    "diet",
    "previous_heart_problems",
    "medication_use",
    "stress_level",
    "sedentary_hours_per_day",
    "income",
    "bmi",
    "triglycerides",
    "physical_activity_days_per_week",
    "sleep_hours_per_day",
    "country",
    "continent",
    "hemisphere",
)

# Request fields read as numbers at scoring time (alcohol is numeric there).
REQUEST_NUMERIC = (
    "age",
    "cholesterol",
    "heart_rate",
    "exercise_hours_per_week",
    "stress_level",
    "sedentary_hours_per_day",
    "income",
    "bmi",
    "triglycerides",
    "physical_activity_days_per_week",
    "sleep_hours_per_day",
    "alcohol_consumption",
)

# Request fields read as 0/1 flags at scoring time.
REQUEST_BINARY = (
    "diabetes",
    "family_history",
    "smoking",
    "obesity",
    "previous_heart_problems",
    "medication_use",
)

# Columns and types of a labelled patient export: identifier, the 24 inputs, the target.
PATIENTS_DDL = ", ".join(
    ["patient_id string"]
    + [f"{c} string" if c in ("sex", PAIR, "diet", "country", "continent", "hemisphere") else f"{c} double"
       for c in SCORING_INPUTS]
    + [f"{TARGET} int"]
)

# Inclusive bounds of the intake form's numeric inputs.
NUMERIC_DOMAIN = {
    "age": (1.0, 120.0),
    "cholesterol": (50.0, 600.0),
    "heart_rate": (20.0, 220.0),
    "exercise_hours_per_week": (0.0, 40.0),
    "stress_level": (1.0, 10.0),
    "sedentary_hours_per_day": (0.0, 24.0),
    "income": (0.0, 1_000_000.0),
    "bmi": (10.0, 60.0),
    "triglycerides": (10.0, 1_500.0),
    "physical_activity_days_per_week": (0.0, 7.0),
    "sleep_hours_per_day": (0.0, 24.0),
}

# Allowed values of the form's categorical inputs that do not come from geography.
SEX_VALUES = ("Male", "Female")
DIET_VALUES = ("Average", "Healthy", "Unhealthy")

# Fallback geography for a country the dimension does not know.
DEFAULT_CONTINENT = "Asia"
DEFAULT_HEMISPHERE = "Northern Hemisphere"

# Metric names logged per run, in report order.
METRIC_KEYS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "pr_auc",
    "recall_at_precision_30",
    "threshold_at_precision_30",
    "precision_at_precision_30",
    "pred_pos_rate_at_precision_30",
    "recall_at_precision_40",
    "threshold_at_precision_40",
    "precision_at_precision_40",
    "pred_pos_rate_at_precision_40",
)

# Display bands around a decision threshold: label, state, explanation.
BAND_BELOW = (
    "BELOW THRESHOLD",
    "success",
    "The estimated risk is below the screening threshold.",
)
BAND_SCREENING = (
    "SCREENING RANGE",
    "warning",
    "The estimated risk is at or just above the screening threshold; consider follow-up screening.",
)
BAND_ABOVE = (
    "ABOVE THRESHOLD",
    "error",
    "The estimated risk is well above the screening threshold; follow-up is recommended.",
)
SCREENING_MARGIN = 0.05

# Frozen operating point of the shipped model.
FROZEN_THRESHOLD = 0.380669721
FROZEN_FLOOR = 0.40
SEED = 42


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns play which role; every job takes one of these."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    binary: tuple[str, ...] = BINARY_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    target_encoded: str = "country"
    label: str = LABEL

    def role_columns(self) -> tuple[str, ...]:
        return self.numeric + self.binary + self.categorical


@dataclass(frozen=True)
class ChainOptions:
    """Feature-chain options; linear and tree models take different defaults."""

    drop_first: bool = True
    interactions: bool = False
    use_target_encoding: bool = True
    smoothing: float = 20.0
    keep_country_onehot: bool = False
    max_categories: int = 10_000

    @staticmethod
    def linear(interactions: bool = True) -> "ChainOptions":
        return ChainOptions(drop_first=True, interactions=interactions)

    @staticmethod
    def tree() -> "ChainOptions":
        return ChainOptions(drop_first=False, interactions=False)


@dataclass(frozen=True)
class SplitSpec:
    """Shares of a seeded stratified split: holdout first, then test within it."""

    holdout: float = 0.30
    test_of_holdout: float = 0.5
    seed: int = SEED
    extra: dict = field(default_factory=dict)
