"""Names and constants shared by the jobs.

The wire format of the recharge log is fixed by the producing service: field
names are case-sensitive and ``bussinessRst`` is the real spelling.
"""

# Top-level JSON fields the reports read, in the order the parser emits them.
LOG_FIELDS = (
    "serviceName",
    "bussinessRst",
    "chargefee",
    "requestId",
    "receiveNotifyTime",
    "provinceCode",
)

# Record kind of a recharge notification, compared without regard to letter case.
NOTIFICATION_SERVICE = "rechargenotifyreq"

# Result code of a successful recharge, compared exactly.
SUCCESS_CODE = "0000"

# Topic that carries the recharge log.
LOG_TOPIC = "recharge-log"

# Consumer group of the reporting service.
REPORT_GROUP = "recharge-stats"

# Reasons a message is quarantined, in the order they are checked.
REJECT_REASONS = (
    "malformed_json",
    "missing_service",
    "missing_result",
    "bad_fee",
    "bad_request_time",
    "bad_notify_time",
    "unknown_province",
)

# Intake cap of the service: 100 records per second per partition over
# 6-second micro-batches.
RECORDS_PER_PARTITION_PER_BATCH = 600
BATCH_INTERVAL = "6 seconds"

# Key of one message in a topic dump.
MESSAGE_KEY = ("topic", "partition_id", "msg_offset")

# Key of one line in a set of log files.
LINE_KEY = ("file_name", "line_no")

# Columns of a message as the topic source delivers it.
ENVELOPE_DDL = (
    "topic STRING, partition_id INT, msg_offset BIGINT, msg_key BINARY, "
    "value STRING, ingest_ts TIMESTAMP"
)
