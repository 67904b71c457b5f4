"""Defaults shared by the jobs. Every operator takes these as parameters."""

SEED = 42
TEST_FRACTION = 0.2

# Label columns of the taxonomy, top level first.
LABEL_COLUMNS = ("service", "category", "subcategory")

# Columns profiled and then dropped before modelling.
SIDE_COLUMNS = ("incident_number", "title", "location", "email", "request_type")

# Column order of the typed ticket table.
TICKET_COLUMNS = (
    "row_id", "incident_number", "opened_at", "subject", "symptom", "sender",
    "service", "category", "subcategory", "title", "location", "email", "request_type",
)

# Words that mark a catch-all or noise label; matched as case-insensitive substrings.
NOISE_LABEL_WORDS = ("cms", "altro", "other", "z-other")

# Vocabulary caps of the per-field features, and of the combined-text features.
FIELD_VOCAB_CAPS = {"sender": 5000, "subject": 15000, "symptom": 35000}
FIELDS = ("sender", "subject", "symptom")
COMBINED_VOCAB_CAP = 50000
COMBINED_MIN_DF_ROWS = 300  # under this many training rows a term needs 1 document, else 2

SUBCATEGORY_FLOOR = 50
TOP_SENDERS = 200
ABSTAIN_LABEL = "unspecified (review)"
ABSTAIN_THRESHOLD = 0.40
CALIBRATION_FOLDS = 3

# The organisation's own web address, stripped from mail footers by the cleaner.
ORG_ADDRESS = "www.example-corp.test"

# Tags a reviewer writes in the decision file.
TAG_TRASHBIN = "TRASHBIN"
TAG_FLAT = "FLAT"
TAG_DEFAULT = "DEFAULT"
TAG_REAL = "REAL"

# Stage names of the stored model tables; global stages use group "*".
STAGE_SERVICE = "service"
STAGE_CATEGORY = "category"
STAGE_SUBCATEGORY = "subcategory"
STAGE_SUBCATEGORY_FULL = "subcategory_full"
GLOBAL_GROUP = "*"
FINAL_FOLD = -1

# Most optimizer iterations of one fit; a fit that needs more is reported as not converged.
MAX_ITERATIONS = 5_000
