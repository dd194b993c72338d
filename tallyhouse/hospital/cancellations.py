"""Appointment cancellation model, used for reminders and overbooking."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import age_in_years, timestamp_ntz_lit
from tallyhouse.functions.text import matches_code
from tallyhouse.hospital.reports import get_patients
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.scoring import score_outcomes


def predict_cancellation_risk(
    appointments: DataFrame, people: DataFrame, learn_before: datetime
) -> DataFrame:
    """Predict the cancellation probability of each appointment on or after ``learn_before``.

    The model is trained on earlier cancelled or completed appointments. Its features are the cancellation
    history by department, doctor, patient and weekday, plus the hour of day and the patient's age.
    """
    is_before_cutoff = F.col("appt_date") < timestamp_ntz_lit(learn_before)
    samples = appointments.filter(
        ~is_before_cutoff
        | (is_before_cutoff & matches_code("status", "cancelled", "completed"))
    )
    features = join_lookup(
        samples, get_patients(people).select("patient_id", "dob"), "patient_id"
    ).select(
        "appt_id",
        F.when(is_before_cutoff, matches_code("status", "cancelled")).alias("label"),
        "department",
        "doctor_id",
        "patient_id",
        F.dayofweek("appt_date").alias("weekday"),
        F.hour("appt_date").alias("hour"),
        age_in_years("dob", "appt_date").alias("age"),
    )
    categorical_features = ["department", "doctor_id", "patient_id", "weekday"]
    scored = score_outcomes(
        features, categorical_features, ["hour", "age"], "cancel_probability"
    )
    return scored.select("appt_id", "cancel_probability")
