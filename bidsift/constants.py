"""Constants that appear in persisted tables and results. Downstream consumers depend on these values."""

# Sentinel values for categorical columns.
ANONYMOUS_USER = "Unidentified"
UNKNOWN = "Unknown"
NOT_DOCTOR = "Not Doctor"
OTHERS = "Others"

# Values of the `dataset` column.
LABELLED = "labelled"
TRAIN = "train"
HOLDOUT = "holdout"
INNER_HOLDOUT = "inner_holdout"
SCORING = "scoring"

# Defaults for dataset splits, fold assignment and random search.
SEED = 101
HOLDOUT_FRACTION = 0.2
NUM_FOLDS = 5
