"""The biochar supply-chain configuration: four operator-filled sheets, the
review queue and the run log, plus the thresholds the rules use.

Column names and order follow the source sheets. Every source sheet ends
with ``sheet_row``, the row's position in its sheet: unique within a table
and the only source order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql.types import StructType

BATCHES = "biochar_production"
BAGS = "bag_production"
APPLICATIONS = "biochar_application"
APPLIED_BAGS = "bag_application"
QUEUE = "validation_queue"
RUN_LOG = "automation_log"

SOURCE_TABLES = (BATCHES, BAGS, APPLICATIONS, APPLIED_BAGS)


@dataclass(frozen=True)
class TableSpec:
    """A source table: its declared schema, the column holding its record id
    (not guaranteed unique) and the name of its cleaned copy."""

    name: str
    ddl: str
    record_key: str | None = None
    cleaned_name: str | None = None
    order_column: str = "sheet_row"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> tuple[str, ...]:
        """Column names in order, read from the DDL without a session."""
        return tuple(part.split()[0] for part in self.ddl.split(","))


BATCHES_SPEC = TableSpec(
    BATCHES,
    "Timestamp timestamp_ntz, username string, activity_id string, biochar_amount_kg double, "
    "number_of_bags bigint, carbon_content_pct double, feedstock_type string, "
    "feedstock_amount double, fuel_amount double, feedstock_humidity double, "
    "feedstock_size string, co2e_persistent double, co2e_100 double, ch4 double, spc double, "
    "margin_of_safety double, electricity_emission double, actual_start_time string, "
    "actual_finish_time string, temp_1 double, temp_2 double, temp_3 double, notes string, "
    "sheet_row bigint",
    record_key="activity_id",
    cleaned_name="CLEANED_prod_batch",
)

BAGS_SPEC = TableSpec(
    BAGS,
    "Timestamp timestamp_ntz, username string, bag_id string, production_id string, "
    "weight string, co2e_persistent double, co2e_100 double, ch4 double, spc double, "
    "margin_of_safety double, electricity_emission double, feedstock_type string, "
    "sheet_row bigint",
    record_key="bag_id",
    cleaned_name="CLEANED_bag_prod",
)

APPLICATIONS_SPEC = TableSpec(
    APPLICATIONS,
    "Timestamp timestamp_ntz, username string, activity_id string, application_type string, "
    "total_weight double, application_date date, number_of_bags bigint, location string, "
    "purpose string, charging_material string, charging_amount double, "
    "co2e_persistent_exc_transport double, co2e_100_exc_transport double, ch4 double, "
    "spc double, biomass_transport_emission double, biochar_transport_emission double, "
    "margin_of_safety double, emission_electricity double, methane_compensation double, "
    "notes string, sheet_row bigint",
    record_key="activity_id",
    cleaned_name="CLEANED_app_batch",
)

APPLIED_BAGS_SPEC = TableSpec(
    APPLIED_BAGS,
    "Timestamp timestamp_ntz, username string, application_id string, bag_id string, "
    "production_id string, bag_weight double, co2e_persistent_excl_transport double, "
    "co2e_100_excl_transport double, ch4 double, spc double, "
    "biomass_emission_transport double, biochar_emission_transport double, "
    "margin_of_safety double, emission_electricity double, feedstock_type string, "
    "sheet_row bigint",
    record_key="bag_id",
    cleaned_name="CLEANED_bag_app",
)

QUEUE_SPEC = TableSpec(
    QUEUE,
    "Sheet string, anomaly_type string, description string, Field string, "
    "original_value string, suggested_fix string, action string, Record_ID string, "
    "detected_at timestamp_ntz, Reviewed_By string, Resolution string, "
    "Resolved_At timestamp_ntz, row_index bigint",
    record_key="Record_ID",
    order_column="row_index",
)

RUN_LOG_SPEC = TableSpec(
    RUN_LOG,
    "Run_Timestamp timestamp_ntz, Sheet_Processed string, Records_In bigint, "
    "Records_Clean bigint, Records_Flagged bigint, Errors_Comma_Decimal bigint, "
    "Errors_Negative bigint, Errors_Missing_Critical bigint, Errors_Duplicate_Bag bigint, "
    "Errors_Orphan_Bag bigint, Errors_Weight_Discrepancy bigint, Errors_Future_Date bigint, "
    "Errors_Invalid_Category bigint, Action_Taken string, Notes string",
    order_column="Run_Timestamp",
)

SPECS = {
    s.name: s
    for s in (BATCHES_SPEC, BAGS_SPEC, APPLICATIONS_SPEC, APPLIED_BAGS_SPEC, QUEUE_SPEC, RUN_LOG_SPEC)
}

# The application types the business accepts, compared exactly.
ALLOWED_APPLICATION_TYPES = (
    "Application-Pure Biochar",
    "Application-Charged Biochar",
    "Sale-Pure Biochar",
    "Sale-Charged Biochar",
)

# Review-queue action labels.
AUTO_FIXED = "AUTO-FIXED → CLEANED"
FLAGGED = "FLAGGED → VALIDATION_QUEUE"


# What cleaning does with rows that share a bag id: remove all, or let the
# first one stay. All are reported either way.
DROP_ALL = "drop_all"
KEEP_FIRST = "keep_first"


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds, the allow-list and the treatment of repeated bags. All
    comparisons are strict: a value exactly on a threshold passes."""

    as_of: date
    max_gap_days: int = 30
    weight_tolerance: float = 0.05
    sum_tolerance: str = "0.01"
    allowed_types: tuple[str, ...] = field(default=ALLOWED_APPLICATION_TYPES)
    duplicates: str = DROP_ALL

    def __post_init__(self):
        if self.duplicates not in (DROP_ALL, KEEP_FIRST):
            raise ValueError(f"duplicates must be {DROP_ALL!r} or {KEEP_FIRST!r}")


def default_config(as_of: date | None = None) -> RuleConfig:
    """Rules evaluated on ``as_of``; today when not given."""
    return RuleConfig(as_of=as_of or date.today())
