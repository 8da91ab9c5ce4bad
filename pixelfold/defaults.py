"""Default experiment settings. Operators and jobs take these values as arguments."""

SEED = 42
NUM_CLASSES = 5
NUM_FOLDS = 5
EPOCHS = 10
TRAIN_BATCH_SIZE = 12
VALID_BATCH_SIZE = 32
SMOOTHING = 0.4
LOSS_SWITCH_EPOCH = 5
MAX_CHECKPOINTS = 3
NUM_TTA_VIEWS = 4

# Network input size (side length) for full photos and thumbnails, and the number of backbone output channels.
PHOTO_SIZE = 512
THUMBNAIL_SIZE = 16
NUM_FEATURES = 16

# Row limits for debug runs (per training or validation split, and per file list) and for result previews.
DEBUG_SPLIT_ROWS = 100
DEBUG_LIST_ROWS = 500
PREVIEW_ROWS = 11

# Supported values for run options.
BACKENDS = ("pil", "cv2")
LOSSES = ("SCE", "CE", "Label", "BTLL")
OPTIMIZERS = ("Adam", "RAdam", "AdamW", "SGD", "Lookahead")
SCHEDULERS = ("Cosine", "Steplr", "Lambda", "Plateau", "WarmupV2", "CosWarm")

# Symmetric cross-entropy: lower bounds for clipping the predicted probabilities and the one-hot target.
PROBABILITY_FLOOR = 1e-7
TARGET_FLOOR = 1e-4

# Bi-tempered loss: the temperature that bounds the loss, and the epsilon that keeps log(target) finite.
BI_TEMPERED_T1 = 0.2
TARGET_EPSILON = 1e-10
