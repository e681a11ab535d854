"""Column names, constraints and explicit schemas shared across jobs.

All timestamps are timezone-naive wall-clock times. Readers never infer schemas.
"""

RUN = "run"
SUBMIT = "submit"
ATTEMPT_TYPES = (RUN, SUBMIT)

# Maximum user id length in the stored table, in code points.
MAX_USER_ID_LENGTH = 32

# Deduplication key for attempts. The timestamp comes first because Spark sorts fastest when the
# leading column rarely has ties.
ATTEMPT_KEY = ["created_at", "user_id", "attempt_type"]

# Keys read from an API record, and keys read from the dict literal in its passback_params.
RECORD_KEYS = [
    "lti_user_id",
    "attempt_type",
    "is_correct",
    "created_at",
    "passback_params",
]
PASSBACK_FIELDS = [
    "oauth_consumer_key",
    "lis_result_sourcedid",
    "lis_outcome_service_url",
]

ATTEMPT_COLUMNS = [
    "user_id",
    *PASSBACK_FIELDS,
    "is_correct",
    "attempt_type",
    "created_at",
]

REPORT_METRICS = [
    "total_attempts",
    "unique_users",
    "successful_attempts",
    "success_rate",
    "run_cnt",
    "submit_cnt",
]

ATTEMPT_SCHEMA = (
    "user_id string, oauth_consumer_key string, lis_result_sourcedid string, "
    "lis_outcome_service_url string, is_correct boolean, attempt_type string, "
    "created_at timestamp_ntz"
)
_INGEST_METADATA_SCHEMA = "src_pos bigint, batch_date date, received_at timestamp_ntz"

STORED_ATTEMPT_SCHEMA = f"id bigint, {ATTEMPT_SCHEMA}"
STAGED_ATTEMPT_SCHEMA = f"{_INGEST_METADATA_SCHEMA}, {ATTEMPT_SCHEMA}"
RAW_RECORD_SCHEMA = f"{_INGEST_METADATA_SCHEMA}, raw string"

API_RESPONSE_SCHEMA = (
    "response_id bigint, client string, range_start timestamp_ntz, range_end timestamp_ntz, "
    "fetched_at timestamp_ntz, http_status int, body string"
)

SKILL_TAG_SCHEMA = "tag_id bigint, block_id string, skill string"

REPORT_METRICS_SCHEMA = (
    "total_attempts bigint, unique_users bigint, successful_attempts bigint, "
    "success_rate double, run_cnt bigint, submit_cnt bigint"
)
REPORT_ROW_SCHEMA = f"created_at string, {REPORT_METRICS_SCHEMA}"
SHEET_ROW_SCHEMA = f"row_no bigint, {REPORT_ROW_SCHEMA}"
