"""Input table schemas, shared by the batch and streaming readers."""

LINES_SCHEMA = "file_name string, line_no long, line string"
WORD_FILES_SCHEMA = "path string, text string, modified_at timestamp"
WORD_FILE_CHANGES_SCHEMA = (
    "change_id long, path string, text string, changed_at timestamp"
)
FILE_TOPICS_SCHEMA = "path string, topic string"
FOLLOW_EDGES_SCHEMA = "src long, dst long, weight int, created_at timestamp"
ACCOUNTS_SCHEMA = (
    "account_id long, handle string, home_region string, n_words long, joined_at timestamp, "
    "is_spam int"
)
ACCOUNT_UPDATES_SCHEMA = (
    "update_id long, account_id long, n_words long, updated_at timestamp"
)
EDGE_CHANGES_SCHEMA = (
    "change_id long, src long, dst long, change_kind string, changed_at timestamp, "
    "received_at timestamp"
)
FOLLOW_OFFERS_SCHEMA = "offer_id long, src long, dst long, accepted int"
LANDMARKS_SCHEMA = "account_id long, title string"
DOCUMENTS_SCHEMA = "doc_id long, text string"

SCHEMAS_BY_TABLE = {
    "edge_lines": LINES_SCHEMA,
    "link_lines": LINES_SCHEMA,
    "word_files": WORD_FILES_SCHEMA,
    "ticket_files": WORD_FILES_SCHEMA,
    "word_file_changes": WORD_FILE_CHANGES_SCHEMA,
    "file_topics": FILE_TOPICS_SCHEMA,
    "follow_edges": FOLLOW_EDGES_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "account_updates": ACCOUNT_UPDATES_SCHEMA,
    "edge_changes": EDGE_CHANGES_SCHEMA,
    "follow_offers": FOLLOW_OFFERS_SCHEMA,
    "landmarks": LANDMARKS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
