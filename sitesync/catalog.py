"""Catalog of replicated tables: their topics, schemas, keys and conflict policies."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum

# Overrides for fields whose column name is not the plain snake_case form of the field name.
_IRREGULAR_COLUMNS = {
    "Dbstatus": "db_status",
    "DateTimeofResult": "date_time_of_result",
    "issync": "is_sync",
    "MachineFId": "machine_fid",
    "Modifieddate": "modified_date",
    "Parameter": "parameter_code",
    "ParameterFId": "parameter_fid",
    "QCID": "qc_id",
    "Result": "result_text",
    "Samplecollectiontime": "sample_collection_time",
    "Sampletype": "sample_type",
    "Timestamp": "logged_at",
}
_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


class ConflictPolicy(Enum):
    """How an upsert is resolved when a message's key already exists in the central table."""

    LATEST_WINS = "latest_wins"
    STATUS_ONLY_RISES = "status_only_rises"
    KEEP_FIRST_IDENTITY = "keep_first_identity"


@dataclass(frozen=True)
class Field:
    """A table field: its name in message payloads, its column name and its Spark type."""

    name: str
    column: str
    type: str


@dataclass(frozen=True)
class TableSpec:
    """Specification of a replicated table. The first field is the id, unique only within a site.

    ``zero_site_allowed`` accepts site 0, which otherwise means "not configured".
    ``unsynced_only`` skips messages unless their sync flag is 0, ``skips_deleted`` skips soft
    deletes, and ``stored_as_synced`` stores the flag as 1 regardless of the incoming value.
    """

    topic: str
    name: str
    route: str
    fields: tuple[Field, ...]
    policy: ConflictPolicy = ConflictPolicy.LATEST_WINS
    site_column: str = "location_id"
    business_key: tuple[str, ...] = ()
    zero_site_allowed: bool = False
    unsynced_only: bool = False
    skips_deleted: bool = False
    stored_as_synced: bool = False

    @property
    def id_column(self) -> str:
        return self.fields[0].column

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)

    @property
    def key(self) -> list[str]:
        """The primary key columns of the central table."""
        return list(
            dict.fromkeys([*(self.business_key or [self.id_column]), self.site_column])
        )

    def field(self, column: str) -> Field | None:
        """Look up a field by column name; ``record_id`` is an alias for the table's id column."""
        target_column = self.id_column if column == "record_id" else column
        return next(
            (field for field in self.fields if field.column == target_column), None
        )


def _parse_fields(declaration: str) -> tuple[Field, ...]:
    """Parse a ``"Name type, Name, ..."`` declaration. The type defaults to string."""
    fields = []
    for entry in declaration.split(","):
        name, _, spark_type = entry.strip().partition(" ")
        column = _IRREGULAR_COLUMNS.get(name) or _WORD_BOUNDARY.sub("_", name).lower()
        fields.append(Field(name, column, spark_type or "string"))
    return tuple(fields)


# Topic and field names are the wire format that the sites send. They are case-sensitive.
PATIENTS = TableSpec(
    topic="dbo.Patient_Details",
    name="patients",
    route="clinical",
    fields=_parse_fields(
        """PatientMasterID bigint, PatientID, PatientName, DOB, Gender, PatLocationID,
        PatLocationName, CreateDate timestamp_ntz, ModifiedDate timestamp_ntz, LocationID bigint,
        IsSync int"""
    ),
)
ORDERS = TableSpec(
    topic="dbo.Orders",
    name="orders",
    route="clinical",
    fields=_parse_fields(
        """OrderID bigint, PatientMasterID bigint, BarcodeNo, BarcodeNoID, TestCode, Sampletype,
        SampleTypeID, Samplecollectiontime timestamp_ntz, DbStatus int, CreatedDate timestamp_ntz,
        ModifiedDate timestamp_ntz, LocationID bigint, IsSync int"""
    ),
    policy=ConflictPolicy.STATUS_ONLY_RISES,
)
RESULTS = TableSpec(
    topic="dbo.Test_Parameters",
    name="results",
    route="clinical",
    fields=_parse_fields(
        """ResultID bigint, OrderID bigint, PatientMasterID bigint, MacDataGuid, ParameterCode,
        TestCode, Result, ResultType, DbStatus int, CreatedDate timestamp_ntz,
        ResultReceivedDate timestamp_ntz, ResultUpdateDate timestamp_ntz,
        ModifiedDate timestamp_ntz, MachineFID bigint, LocationID bigint, IsSync int,
        InstrumentId"""
    ),
    policy=ConflictPolicy.STATUS_ONLY_RISES,
)
UTILITY_EXCEPTIONS = TableSpec(
    topic="dbo.UtilityException",
    name="utility_exceptions",
    route="clinical",
    fields=_parse_fields(
        """ID bigint, MessageString, ErrorCode, Timestamp timestamp_ntz, MachineFID bigint,
        BarcodeNo, ModifiedDate timestamp_ntz, LocationID bigint, IsSync int"""
    ),
)
LOCATIONS = TableSpec(
    topic="dbo.LocationMaster",
    name="locations",
    route="clinical",
    fields=_parse_fields(
        """LocationID bigint, LocationName, CreateDate timestamp_ntz, ModifiedDate timestamp_ntz,
        CenterId, IsSync int"""
    ),
)
PRODUCT_LICENCES = TableSpec(
    topic="dbo.ProductAuth_Table",
    name="product_licences",
    route="clinical",
    fields=_parse_fields(
        """AuthID bigint, AuthKey, CreateDate timestamp_ntz, ModifiedDate timestamp_ntz, ExpTime,
        MacID, MachineName, LocationID bigint, IsSync int"""
    ),
)
USERS = TableSpec(
    topic="dbo.Users",
    name="users",
    route="clinical",
    fields=_parse_fields(
        """id bigint, firstName, lastName, email, phoneNumber, location, role, userName,
        confirmUserName, password, confirmPassword, createdDate timestamp_ntz,
        modifiedDate timestamp_ntz, IsDeleted int, IsActive int, LocationID bigint, IsSync int"""
    ),
)
TEST_CODES = TableSpec(
    topic="dbo.ExtTestCodeConfiguration",
    name="test_codes",
    route="clinical",
    fields=_parse_fields(
        """ID bigint, LISParamId, LISParamName, IsDeleted int, CreateDate timestamp_ntz,
        ModifiedDate timestamp_ntz, LocationID bigint, IsSync int"""
    ),
)
BROKER_STATUS = TableSpec(
    topic="dbo.KafkaBrokerStatus",
    name="broker_status",
    route="clinical",
    fields=_parse_fields(
        """ID bigint, LocationID bigint, logType, issync int, created_at timestamp_ntz,
        updated_at timestamp_ntz, IsRunning int"""
    ),
)
LOG_EXCEPTIONS = TableSpec(
    topic="dbo.LogException",
    name="log_exceptions",
    route="device",
    fields=_parse_fields(
        """ID bigint, MachineFID bigint, MessageString, Timestamp timestamp_ntz, LogType,
        ErrorCode, ModifiedDate timestamp_ntz, LocationID bigint, IsSync int"""
    ),
)
MACHINES = TableSpec(
    topic="dbo.Machine",
    name="machines",
    route="device",
    fields=_parse_fields(
        """ID bigint, MachineName, LocationID bigint, CategoryID bigint, ConnectionMode, QCStatus,
        CreateDate timestamp_ntz, ModifiedDate timestamp_ntz, IsSync int, InstrumentId,
        IsDeleted int"""
    ),
)
VERSION_LOG = TableSpec(
    topic="dbo.AppVersionLog",
    name="version_log",
    route="device",
    fields=_parse_fields(
        """Id bigint, InstallationVersionNumber, InstallationSystemName, UserName, InstrumentName,
        LocationName, CenterId, LogDate timestamp_ntz, BuildVersion, BuildDate, IsSync int"""
    ),
    site_column="center_id",
    zero_site_allowed=True,
    unsynced_only=True,
    stored_as_synced=True,
)
MACHINE_MAPPINGS = TableSpec(
    topic="dbo.MachineMapping",
    name="machine_mappings",
    route="device",
    fields=_parse_fields(
        """Id bigint, MachineFId bigint, ConfigMachineDataFID bigint, ParameterFId bigint, pFrom,
        pTo, TestParamFID bigint, Expression, DecimalPlaces int, CheckField, test, postfix,
        SampleType, IsDeleted int, CreateDate timestamp_ntz, ModifiedDate timestamp_ntz,
        TestFID bigint, LocationID bigint, IsSync int"""
    ),
    policy=ConflictPolicy.KEEP_FIRST_IDENTITY,
    business_key=("machine_fid", "test_param_fid"),
    zero_site_allowed=True,
    unsynced_only=True,
    skips_deleted=True,
)
QC_RECORDS = TableSpec(
    topic="dbo.QCIntegrationTable",
    name="qc_records",
    route="qc",
    fields=_parse_fields(
        """QCID bigint, SenderName, DateTimeofResult, LotID, ControlLevel, QCBottleNo, ActionCode,
        SampleType, Parameter, Dilution, ResultValue, Unit, ReferenceRange, Flags, RerunFlags,
        OperatorID, Comment1, Comment2, MachineFid bigint, InstrumentID, LocationId bigint,
        Dbstatus int, CreatedDate, Modifieddate, IsSync int"""
    ),
)

TABLES = (
    PATIENTS,
    ORDERS,
    RESULTS,
    UTILITY_EXCEPTIONS,
    LOCATIONS,
    PRODUCT_LICENCES,
    USERS,
    TEST_CODES,
    BROKER_STATUS,
    LOG_EXCEPTIONS,
    MACHINES,
    VERSION_LOG,
    MACHINE_MAPPINGS,
    QC_RECORDS,
)
CLINICAL_TABLES = tuple(table for table in TABLES if table.route == "clinical")
DEVICE_TABLES = tuple(table for table in TABLES if table.route == "device")
GUARDED_TABLES = tuple(
    table for table in TABLES if table.policy is ConflictPolicy.STATUS_ONLY_RISES
)

HEARTBEAT_TOPIC = "producer_heartbeat"
HEARTBEAT_FIELDS = (
    Field("producer_id", "producer_id", "string"),
    Field("producer_name", "producer_name", "string"),
    Field("location_id", "location_id", "string"),
    Field("timestamp", "sent_at", "timestamp_ntz"),
)
# Not replicated: maintained in the central database, with one row per producer.
PRODUCER_STATUS = TableSpec(
    topic="dbo.ProducerStatus",
    name="producer_status",
    route="liveness",
    fields=_parse_fields(
        "producer_id, producer_name, location_id, last_heartbeat timestamp_ntz, status int"
    ),
    site_column="producer_id",
)
ACKNOWLEDGEMENT_TOPIC = "acknowledgements"

# Order and result statuses progress from ordered to released; 0 is a draft.
STATUS_ORDERED = 1
STATUS_MEASURED = 3
STATUS_RELEASED = 5
STATUS_ARCHIVED = 6
