"""Fixed schemas used at every boundary of the pipeline."""

from pyspark.sql import types as T

# Captured pages of the two site views, one row per page read.
INDEX_PAGES_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("view", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

# Stored snapshot history: the nine raw snapshot columns named plainly, plus
# the index, the day of the file and where and when the file landed.
HISTORY_SCHEMA = T.StructType([
    T.StructField("index_code", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("Tipo", T.StringType()),
    T.StructField("theoretical_qty", T.LongType()),
    T.StructField("weight_pct", T.DoubleType()),
    T.StructField("Data", T.StringType()),
    T.StructField("Setor", T.StringType()),
    T.StructField("sector_weight_pct", T.DoubleType()),
    T.StructField("sector_cum_weight_pct", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# The nine raw snapshot columns, in the order the collector stores them:
# the code view's six columns followed by the sector view's last three.
RAW_SNAPSHOT_COLUMNS = [
    "ticker", "company", "Tipo", "theoretical_qty", "weight_pct", "Data",
    "Setor", "sector_weight_pct", "sector_cum_weight_pct",
]

# Published refined table: one row per index, company, sector and refined date.
REFINED_SCHEMA = T.StructType([
    T.StructField("index_code", T.StringType()),
    T.StructField("empresa", T.StringType()),
    T.StructField("Setor", T.StringType()),
    T.StructField("Data", T.StringType()),
    T.StructField("quantidade_total", T.LongType()),
    T.StructField("quantidade_total_previous", T.LongType()),
    T.StructField("diff_quantidade", T.LongType()),
])

REFINED_COLUMNS = [f.name for f in REFINED_SCHEMA.fields]

# The refined table is laid out one folder per date and, inside it, per company.
REFINED_PARTITION_COLUMNS = ["Data", "empresa"]

# The raw store is laid out one folder per index and, inside it, per day.
RAW_PARTITION_COLUMNS = ["index_code", "snapshot_date"]

QUALITY_RESULTS_SCHEMA = T.StructType([
    T.StructField("context", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("evaluated_at", T.TimestampType()),
])
