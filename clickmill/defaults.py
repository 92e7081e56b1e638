"""Default settings for the conversion model. Each can be overridden by a job parameter."""

# Time bounds of the single hold-out fold and of the four cross-validation folds.
HOLDOUT_BOUNDS = ("2017-11-09 15:30:00", "2017-11-09 16:00:00")
CROSS_VALIDATION_BOUNDS = (
    "2017-11-09 04:00:00",
    "2017-11-09 09:00:00",
    "2017-11-09 13:00:00",
    *HOLDOUT_BOUNDS,
)

# Validate on the same hours of the day in which predictions are requested.
VALIDATION_HOURS = (4, 5, 6, 9, 10, 11, 13, 14, 15)
HOUR_SETS = {
    "all": VALIDATION_HOURS,
    "first": VALIDATION_HOURS[:1],
    "rest": VALIDATION_HOURS[1:],
}

# Optional training data filters: an IP range and a recent time period.
MAX_TRAINING_IP = 126413
RECENT_PERIOD_START = "2017-11-07 16:00:00"

# Groups and category values with at most this many training rows are pooled as rare.
TARGET_ENCODING_THRESHOLD = 1000
RARE_VALUE_THRESHOLD = 100

# Embedding dimension for each categorical input of the neural networks.
EMBEDDING_WIDTHS = {"app": 20, "device": 20, "os": 20, "channel": 20, "click_hour": 3}
CATEGORY_COLUMNS = tuple(EMBEDDING_WIDTHS)

# Rows per class in a balanced sample, rows per training batch, and the seed for all sampling.
SAMPLE_SIZE = 20_000
BATCH_SIZE = 1024
SAMPLING_SEED = 2018

# Seed of a single boosting run, and the seeds of the runs that are blended.
BOOSTING_SEED = 5018
BLEND_SEEDS = (2018, 3018, 4018, 5018)

# Number of models fitted concurrently. Each keeps a copy of the training data on the executors.
PARALLEL_FITS = 4
