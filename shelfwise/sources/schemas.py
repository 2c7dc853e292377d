"""Declared schemas of the raw tables and the column order of the enriched table."""

from pyspark.sql import types as T

STORES = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("store_size", T.IntegerType()),
])

CONTEXT_MEASURES = [
    "temperature", "fuel_price",
    "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
    "cpi", "unemployment",
]
MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]

WEEKLY_CONTEXT = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("week_date", T.DateType()),
        T.StructField("is_holiday", T.BooleanType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CONTEXT_MEASURES]
)

DEPT_SALES = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("dept", T.IntegerType()),
    T.StructField("week_date", T.DateType()),
    T.StructField("weekly_sales", T.DoubleType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

UNLABELLED_WEEKS = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("dept", T.IntegerType()),
    T.StructField("week_date", T.DateType()),
    T.StructField("is_holiday", T.BooleanType()),
])

RAW_SCHEMAS = {
    "stores": STORES,
    "weekly_context": WEEKLY_CONTEXT,
    "dept_sales": DEPT_SALES,
    "unlabelled_weeks": UNLABELLED_WEEKS,
}

# Role of each dataset of the workload, as reported by the catalog summary.
ROLES = {
    "stores": "dimension",
    "weekly_context": "context",
    "dept_sales": "fact",
    "unlabelled_weeks": "unlabelled",
    "enriched": "enriched",
}

# Columns of a sales line; two lines are the same delivery when all of them are equal.
LINE_COLUMNS = [f.name for f in DEPT_SALES.fields]

# Keys that attach weekly context to a sales line.
CONTEXT_KEYS = ["store", "week_date", "is_holiday"]

ENRICHED_COLUMNS = (
    ["store", "week_date", "is_holiday", "dept", "weekly_sales"]
    + CONTEXT_MEASURES
    + ["store_type", "store_size", "year", "month", "week_of_year", "markdown_total"]
)

ENRICHED = T.StructType(
    [DEPT_SALES[c] for c in ENRICHED_COLUMNS[:5]] + [WEEKLY_CONTEXT[c] for c in CONTEXT_MEASURES]
    + [STORES["store_type"], STORES["store_size"]]
    + [T.StructField(c, T.IntegerType()) for c in ("year", "month", "week_of_year")]
    + [T.StructField("markdown_total", T.DoubleType())]
)

# Columns each raw table must carry for the jobs to run (matched without regard to case).
REQUIRED_COLUMNS = {
    "stores": ["store", "store_type", "store_size"],
    "weekly_context": ["store", "week_date", "is_holiday"] + CONTEXT_MEASURES,
    "dept_sales": ["store", "dept", "week_date", "weekly_sales", "is_holiday"],
    "unlabelled_weeks": ["store", "dept", "week_date", "is_holiday"],
}
