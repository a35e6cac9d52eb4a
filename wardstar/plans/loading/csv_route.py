"""Load CSV extracts into the typed landing table and then into the star schema."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import utc_timestamp_literal
from wardstar.functions.parsing import all_not_null
from wardstar.plans.loading import dimensions
from wardstar.plans.loading.facts import load_facts
from wardstar.scratch import materialize, scratch_scope
from wardstar.session import run_concurrently
from wardstar.sources.csv_lines import (
    parse_lines,
    get_rejected_lines,
    get_valid_records,
)
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rejected_lines_table(warehouse: Warehouse) -> Table:
    """Return the latest load's rejects table, with ``file_name``, ``line_no`` and ``reason``."""
    return warehouse.raw("hospital_quality_rejects")


@scratch_scope()
def land_csv(warehouse: Warehouse, lines: DataFrame, run_time: datetime) -> int:
    """Overwrite the landing table with valid lines and the rejects table with malformed ones."""
    return _write_landing_table(warehouse, materialize(parse_lines(lines)), run_time)


def _write_landing_table(
    warehouse: Warehouse, parsed: DataFrame, run_time: datetime
) -> int:
    records = get_valid_records(parsed).withColumn(
        "loaded_at", utc_timestamp_literal(run_time)
    )
    landed_count, rejected_count = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.landing.replace(records),
            lambda: rejected_lines_table(warehouse).replace(get_rejected_lines(parsed)),
        ],
    )
    log.info(
        "%s: %d lines landed, %d rejected",
        warehouse.landing.name,
        landed_count,
        rejected_count,
    )
    return landed_count


@scratch_scope()
def load_star_from_csv(
    warehouse: Warehouse, lines: DataFrame, run_time: datetime
) -> dict[str, dimensions.LoadCounts]:
    """Load the landing table and star schema, using each hospital's last line for its attributes."""
    parsed = materialize(parse_lines(lines))
    _write_landing_table(warehouse, parsed, run_time)
    landing_df = warehouse.landing.read()

    # The landing table doesn't preserve line order, so build hospitals from the parsed lines.
    last_line = F.max_by(F.struct(*dimensions.HOSPITAL_ATTRIBUTES), "line_id").alias(
        "last"
    )
    provider_records = get_valid_records(parsed).where(all_not_null("provider_id"))
    latest_records = (
        provider_records.groupBy("provider_id")
        .agg(last_line)
        .select("provider_id", "last.*")
    )
    hospitals = dimensions.build_hospital_rows(
        latest_records, utc_timestamp_literal(run_time)
    )
    return {
        "dim_hospital": dimensions.upsert_hospitals(warehouse, hospitals),
        "dim_diagnosis": dimensions.merge_measures(warehouse, landing_df, run_time),
        "fact_encounters": load_facts(
            warehouse, landing_df, run_time, match_undated=True
        ),
    }
