"""Field names, defaults and allowed values shared by all stages."""

# Defaults for publishing settings that are not configured.
DEFAULT_SESSION = "session-001"
DEFAULT_CAMPAIGN = "Campagna senza nome"
DEFAULT_STORE = "enriched"

# Number of previous utterances sent to the model as context with each new one.
CONTEXT_SIZE = 5

# Allowed values and length limits requested of the model.
RISK_LEVELS = ("low", "medium", "high")
ROLL_TYPES = ("attack", "skill", "saving_throw", "damage", "other")
MAX_ACTION_WORDS = 12
MAX_HINT_WORDS = 35

# Annotation fields and the defaults used when the model omits them.
UNKNOWN_RISK = "unknown"
ANNOTATION_DEFAULTS = {
    "character": "",
    "action": "",
    "roll": None,
    "roll_type": "other",
    "party_risk": UNKNOWN_RISK,
    "dm_hint": "",
}

# Fallbacks used in place of an annotation when the model call fails.
FALLBACK_HINT = "(suggerimento non disponibile)"
FALLBACK_ACTION_LENGTH = 60

MESSAGE_FIELDS = ("t", "text", "session_id", "campaign")
ANNOTATION_FIELDS = tuple(ANNOTATION_DEFAULTS)
EVENT_FIELDS = (
    "event_time",
    "session_id",
    "campaign",
    "raw_text",
    *ANNOTATION_FIELDS,
    "ingest_ts",
)
FEED_FIELDS = ("event_time", "character", "action", "party_risk", "dm_hint")

# Uniquely identifies a line across all transcripts.
LINE_ID = ("file_id", "line_no")

# Uniquely identifies a message in its log. The offset comes first because sorts compare the first column fastest.
MESSAGE_ID = ("msg_offset", "topic_partition")

# A session ID can be reused across campaigns, so a game needs a composite key.
GAME_KEY = ("campaign", "session_id")

# Deduplication key: events that match on these fields are the same utterance, regardless of their annotations.
UTTERANCE_ID = ("session_id", "campaign", "event_time", "raw_text")
