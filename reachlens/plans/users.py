"""Users: the physician dimension and the profile the reports segment by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.codes import decode_crm_status
from reachlens.operators.lookups import with_names

# (physician id column, dictionary dimension, output name) of the user dimension.
USER_NAMES = (
    ("user_type_id", "user_type", "user_type"),
    ("degree", "degree", "degree_name"),
    ("zone", "zone", "Zone"),
    ("primary_specialty", "speciality", "Speciality"),
    ("city", "city", "City"),
    ("state", "state", "State"),
    ("country", "country", "Country"),
    ("medical_council", "council", "medical_council"),
)

# The profile takes the user type from the second user system.
PROFILE_NAMES = (
    ("primary_specialty", "speciality", "Speciality"),
    ("master_user_type_id", "master_user_type", "usertype"),
    ("state", "state", "State"),
)


_P = "__name_"


def _n(name: str):
    return F.col(_P + name).alias(name)


def extracted_physicians(physicians: DataFrame) -> DataFrame:
    """Physicians with a positive id; id 0 is a placeholder account."""
    return physicians.where(F.col("uid") > 0)


def user_dimension(physicians: DataFrame, lookups: DataFrame) -> DataFrame:
    """User stage table: decoded CRM status and lookup names, one row per user."""
    named = with_names(extracted_physicians(physicians), lookups, USER_NAMES, prefix=_P)
    return named.select(
        F.col("uid").alias("user_master_id"),
        "first_name",
        "last_name",
        _n("user_type"),
        decode_crm_status("crmstatus").alias("crmstatus"),
        _n("degree_name"),
        F.col("gender").alias("Sex"),
        _n("Zone"),
        _n("Speciality"),
        _n("City"),
        _n("State"),
        _n("Country"),
        _n("medical_council"),
    )


def user_profile(physicians: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per user: Speciality, usertype and State, names exactly as stored."""
    named = with_names(extracted_physicians(physicians), lookups, PROFILE_NAMES, prefix=_P)
    return named.select("uid", _n("Speciality"), _n("usertype"), _n("State"))
