"""Explicit schemas for the two feeds, their stage tables and the model. Nothing is inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()
COUNT = IntegerType()
NUMBER = LongType()
STATUS_ID = ShortType()

INGESTED_AT = "_ingested_at"


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Notation:
    """The date and timestamp formats of a source. ISO 8601 is always accepted.

    Attributes:
        time_zone: Time zone assumed for timestamps that do not specify one.
        date_formats: Additional Spark datetime patterns for dates, such as ``M/d/yyyy``.
        time_formats: Additional timestamp patterns, such as ``M/d/yyyy H:mm``. Any time zone
            must come last.
    """

    time_zone: str = "UTC"
    date_formats: tuple[str, ...] = ()
    time_formats: tuple[str, ...] = ()


ISO_UTC = Notation()


@dataclass(frozen=True)
class Feed:
    """A type of agency export, defined by its primary key and field types."""

    name: str
    key: str
    fields: Mapping[str, DataType]
    notation: Notation = ISO_UTC

    @property
    def stage_name(self) -> str:
        """Name of the stage table that accumulates this feed's records."""
        return f"stage_{self.name}"

    @property
    def stage_schema(self) -> StructType:
        """Stage table schema: the typed fields plus each key's first ingestion timestamp."""
        return schema(**self.fields, **{INGESTED_AT: TIME})

    @property
    def raw_schema(self) -> StructType:
        """Raw table schema: delivery metadata plus the fields as uncleaned strings."""
        text_fields = dict.fromkeys(self.fields, TEXT)
        return schema(
            arrival_no=NUMBER, export_id=NUMBER, received_at=TIME, **text_fields
        )

    @property
    def attributes(self) -> list[str]:
        """Names of the non-key fields."""
        return [name for name in self.fields if name != self.key]

    def fields_of_type(self, data_type: DataType) -> list[str]:
        """Return the names of the fields with the given data type."""
        return [name for name in self.fields if self.fields[name] == data_type]

    def narrowed(self, *attributes: str) -> Feed:
        """Return a copy of this feed with only its key and the given fields."""
        return replace(
            self, fields={name: self.fields[name] for name in (self.key, *attributes)}
        )

    def written_in(self, notation: Notation) -> Feed:
        """Return a copy of this feed that uses the given date and timestamp formats."""
        return replace(self, notation=notation)


# The columns of a caregiver export, in their usual order.
CAREGIVERS = Feed(
    name="caregivers",
    key="caregiver_id",
    fields={
        "franchisor_id": TEXT,
        "agency_id": TEXT,
        "subdomain": TEXT,
        "profile_id": TEXT,
        "caregiver_id": TEXT,
        "external_id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "phone_number": TEXT,
        "gender": TEXT,
        "applicant": FLAG,
        "birthday_date": DATE,
        "onboarding_date": DATE,
        "location_name": TEXT,
        "locations_id": TEXT,
        "applicant_status": TEXT,
        "status": TEXT,
    },
)

# The columns of a visit-log export, in their usual order.
CARELOGS = Feed(
    name="carelogs",
    key="carelog_id",
    fields={
        "franchisor_id": TEXT,
        "agency_id": TEXT,
        "carelog_id": TEXT,
        "caregiver_id": TEXT,
        "parent_id": TEXT,
        "start_datetime": TIME,
        "end_datetime": TIME,
        "clock_in_actual_datetime": TIME,
        "clock_out_actual_datetime": TIME,
        "clock_in_method": TEXT,
        "clock_out_method": TEXT,
        "status": TEXT,
        "split": FLAG,
        "documentation": TEXT,
        "general_comment_char_count": COUNT,
    },
)

FEEDS = (CAREGIVERS, CARELOGS)

# One row per header or record of a CSV export. An export's lowest record_no is its header.
CSV_RECORDS = schema(
    export_id=NUMBER, record_no=NUMBER, received_at=TIME, csv_text=TEXT
)

# The model's seven lookup tables and two entity tables. The first column is the primary key.
MODEL_SCHEMAS = {
    "model_franchisor": schema(franchisor_id=TEXT, name=TEXT),
    "model_agency": schema(agency_id=TEXT, name=TEXT),
    "model_profile": schema(profile_id=TEXT),
    "model_external_identifier": schema(external_id=TEXT),
    "model_employment_status": schema(
        employment_status_id=STATUS_ID, employment_status=TEXT
    ),
    "model_applicant_status": schema(
        applicant_status_id=STATUS_ID, applicant_status=TEXT
    ),
    "model_locations": schema(locations_id=TEXT, name=TEXT),
    "model_caregiver": schema(
        caregiver_id=TEXT,
        franchisor_id=TEXT,
        agency_id=TEXT,
        locations_id=TEXT,
        profile_id=TEXT,
        external_id=TEXT,
        applicant_status_id=STATUS_ID,
        employment_status_id=STATUS_ID,
        is_active=FLAG,
    ),
    "model_carevisit": schema(
        carelog_id=TEXT,
        caregiver_id=TEXT,
        agency_id=TEXT,
        franchisor_id=TEXT,
        parent_id=TEXT,
        start_at=TIME,
        end_at=TIME,
        in_at=TIME,
        out_at=TIME,
        clock_in_method=TEXT,
        clock_out_method=TEXT,
        status_code=TEXT,
        is_split=FLAG,
        comment_chars=COUNT,
    ),
}
