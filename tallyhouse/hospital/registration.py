"""Validation rules for raw patient records, and the registration audit log."""

from pyspark.sql import DataFrame

from tallyhouse.operators.intake import Field, Intake, LoadJob
from tallyhouse.operators.logs import ChangeLog
from tallyhouse.operators.ordered import max_id_subquery
from tallyhouse.sources.codes import GENDERS, MAX_TEXT_LENGTHS
from tallyhouse.sources.feeds import get_requests
from tallyhouse.sources.schemas import TIMESTAMP_TYPE

PATIENT_FIELDS = (
    Field(
        "full_name", required=True, max_length=MAX_TEXT_LENGTHS["people"]["full_name"]
    ),
    Field("dob", "date"),
    Field("phone", max_length=MAX_TEXT_LENGTHS["people"]["phone"]),
    Field("gender", allowed=GENDERS),
    Field("blood_group", max_length=MAX_TEXT_LENGTHS["people"]["blood_group"]),
)


def validate_patient_requests(requests: DataFrame, people: DataFrame) -> Intake:
    """Validate the add_patient requests. Separate requests with identical details are not deduplicated."""
    validated = Intake.from_objects(
        get_requests(requests, "add_patient"), PATIENT_FIELDS
    )
    return validated.with_new_keys("person_id", max_id_subquery("person_id", people))


def registration_audit(changes: DataFrame) -> DataFrame:
    """Return one audit entry for each person inserted in the change set."""
    return changes.filter("op = 'insert'").selectExpr(
        "seq",
        "person_id AS patient_id",
        "'NEW_PATIENT_REGISTERED' AS action",
        "changed_at",
    )


PATIENT_AUDIT = ChangeLog(
    "patient_audit",
    "log_id",
    "people",
    registration_audit,
    {"patient_id": "bigint", "action": "string", "changed_at": TIMESTAMP_TYPE},
)

LOAD_PATIENTS = LoadJob(
    "load_patients",
    "people",
    lambda tables: validate_patient_requests(tables["requests"], tables["people"]),
    shown=("person_id", "full_name", "gender"),
    dated="created_at",
    audit=PATIENT_AUDIT,
)
