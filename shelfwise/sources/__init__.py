"""Raw-table readers, sinks and the storage zone."""

from shelfwise.sources.schemas import RAW_SCHEMAS, ENRICHED_COLUMNS
from shelfwise.sources.tables import (
    RawTables,
    read_raw,
    read_table,
    read_csv,
    read_parquet,
    write_parquet,
    write_csv,
    metrics_table,
    register_views,
    storage_zone,
    zone_path,
    dataset_zone,
    table_path,
    land_tables,
)
