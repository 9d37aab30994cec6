"""Column layouts of the complaint tables.

The intake delivers one record per complaint with 25 columns.  Text columns
are kept as delivered in silver; cleaning is a separate, opt-in job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivered complaint record, in delivery order of the columns.
COMPLAINT_FIELDS = [
    ("src_order", T.LongType()),
    ("protocol", T.StringType()),
    ("loaded_at", T.TimestampNTZType()),
    ("source_file", T.StringType()),
    ("company", T.StringType()),
    ("manager", T.StringType()),
    ("status", T.StringType()),
    ("evaluation", T.StringType()),
    ("channel", T.StringType()),
    ("contacted_company", T.StringType()),
    ("answered", T.StringType()),
    ("region_name", T.StringType()),
    ("state", T.StringType()),
    ("city", T.StringType()),
    ("area", T.StringType()),
    ("subject", T.StringType()),
    ("problem", T.StringType()),
    ("problem_group", T.StringType()),
    ("classifier_code", T.StringType()),
    ("opened_at", T.StringType()),
    ("closed_at", T.StringType()),
    ("review_days", T.LongType()),
    ("response_deadline", T.StringType()),
    ("rating", T.LongType()),
    ("response_days", T.StringType()),
]
COMPLAINT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in COMPLAINT_FIELDS])
COMPLAINT_COLUMNS = [n for n, _ in COMPLAINT_FIELDS]

# Intake bookkeeping columns: they describe the delivery, not the complaint.
DELIVERY_COLUMNS = ["src_order", "loaded_at", "source_file"]

# Everything that describes the complaint itself; two records with equal
# content are copies of one another (a re-sent record).
CONTENT_COLUMNS = [c for c in COMPLAINT_COLUMNS if c not in DELIVERY_COLUMNS]

# The free-text attributes from company to response_days (19 columns).
TEXT_COLUMNS = [
    "company", "manager", "status", "evaluation", "channel", "contacted_company",
    "answered", "region_name", "state", "city", "area", "subject", "problem",
    "problem_group", "classifier_code", "opened_at", "closed_at",
    "response_deadline", "response_days",
]

# Column order used by the text-cleaning jobs: bookkeeping, text, numbers.
TEXT_FIRST_ORDER = DELIVERY_COLUMNS[:1] + ["protocol"] + DELIVERY_COLUMNS[1:] + TEXT_COLUMNS + ["review_days", "rating"]

# Natural keys of the four attribute dimensions.
COMPANY_KEY = ["company"]
STATUS_KEY = ["status", "evaluation", "channel", "contacted_company", "answered"]
LOCATION_KEY = ["region_name", "state", "city"]
PROBLEM_KEY = ["area", "subject", "problem", "problem_group", "classifier_code"]

# Measures carried unchanged from silver into the fact table.
FACT_MEASURES = ["review_days", "response_deadline", "rating", "response_days"]

UPDATE_FIELDS = [
    ("update_id", T.LongType()),
    ("protocol", T.StringType()),
    ("changed_at", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("evaluation", T.StringType()),
    ("answered", T.StringType()),
    ("closed_at", T.StringType()),
    ("rating", T.LongType()),
    ("response_days", T.StringType()),
    ("note", T.StringType()),
]
UPDATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in UPDATE_FIELDS])
