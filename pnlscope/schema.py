"""Column names, schemas, keys and tags of the P&L data model."""

from pyspark.sql import types as T

BASE_TAG = "BASE"
WHATIF_TAG = "WHATIF"
PUBLISH_TAGS = (BASE_TAG, WHATIF_TAG)

# The business key names one valuation of one deal under one scenario.
BUSINESS_KEY = ["busDate", "dealId", "prodId", "portFolioId", "scenarioId"]
# The identity adds the tag, so a base row and its override are two facts.
IDENTITY = BUSINESS_KEY + ["baseOrWhatIf"]

FACT_COLUMNS = [
    "busDate", "dealId", "prodId", "portFolioId", "scenarioId",
    "pnl", "baseOrWhatIf", "uid", "eventTime",
]

FACT_SCHEMA = T.StructType([
    T.StructField("busDate", T.StringType()),
    T.StructField("dealId", T.StringType()),
    T.StructField("prodId", T.StringType()),
    T.StructField("portFolioId", T.StringType()),
    T.StructField("scenarioId", T.IntegerType()),
    T.StructField("pnl", T.FloatType()),
    T.StructField("baseOrWhatIf", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("eventTime", T.TimestampType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("drilldown_request_id", T.LongType()),
    T.StructField("filter_condition", T.StringType()),
    T.StructField("drilldown_dim", T.StringType()),
    T.StructField("processed", T.BooleanType()),
])

TOTALS_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.StringType(), False),
    T.StructField("scenario_id", T.IntegerType(), False),
    T.StructField("sum_pnl", T.DoubleType()),
])

TOTALS_KEY = ["portfolio_id", "scenario_id"]

DRILLDOWN_SCHEMA = T.StructType([
    T.StructField("drilldown_request_id", T.LongType()),
    T.StructField("dim_1", T.StringType()),
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("dim_1_pnl", T.DoubleType()),
])

DRILLDOWN_KEY = ["drilldown_request_id", "dim_1", "scenario_id"]

# Table names of the raw inputs inside a tables folder.
FACTS_TABLE = "pnl_facts"
MESSAGES_TABLE = "pnl_messages"
LINES_TABLE = "pnl_lines"
REQUESTS_TABLE = "drilldown_requests"
