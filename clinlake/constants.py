"""Domain constants of the readmission program, all overridable by parameters."""

from __future__ import annotations

# Readmission-program categories in report order.
CATEGORIES = ("AMI", "HF", "Pneumonia", "COPD", "CABG", "THA_TKA")

# SNOMED codes that place a condition in a readmission-program category.
HRRP_CODES = {
    "AMI": ("22298006", "401303003", "401314000", "399211009"),
    "HF": ("88805009", "84114007"),
    "Pneumonia": ("233604007", "10509002"),
    "COPD": ("185086009", "13645005"),
    "CABG": ("399261000",),
    "THA_TKA": ("239873007", "239872002"),
}

# National 30-day readmission rate per category (a fraction).
NATIONAL_RATES = {
    "AMI": 0.155,
    "HF": 0.215,
    "Pneumonia": 0.160,
    "COPD": 0.195,
    "CABG": 0.125,
    "THA_TKA": 0.045,
}

# Cost of one readmission per category, in dollars.
READMISSION_COSTS = {
    "AMI": 14800.0,
    "HF": 13500.0,
    "Pneumonia": 12200.0,
    "COPD": 11800.0,
    "CABG": 25000.0,
    "THA_TKA": 16500.0,
}

PENALTY_CAP = 0.03            # largest penalty share of revenue
RATE_CAP = 0.50               # largest adjusted readmission rate
REFERENCE_REVENUE = 85_000_000.0   # revenue at which measured volumes apply unscaled
WASHOUT_DAYS = 90
READMISSION_DAYS = 30
SMALL_CATEGORY_SHARE = 0.05   # category share of discharges used when nothing was measured

# Visit classes counted as acute care, and OMOP visit concepts per class code.
ACUTE_CLASSES = ("IMP", "EMER")
VISIT_CONCEPTS = {"IMP": 9201, "AMB": 9202, "EMER": 9203}
VISIT_TYPE_LABELS = {9201: "Inpatient", 9202: "Outpatient", 9203: "Emergency"}
GENDER_CONCEPTS = {"male": 8507, "female": 8532}

# OMOP type concepts written by the CDM projections.
OBSERVATION_PERIOD_TYPE = 44814724
VISIT_TYPE = 44818518
CONDITION_TYPE = 32020
PROCEDURE_TYPE = 38000275
DRUG_TYPE = 38000177
OBSERVATION_TYPE = 38000280
DEATH_TYPE = 32510

# Default scenario grid: 45 rate multipliers by 50 revenues.
GRID_MULTIPLIER_START = 0.3
GRID_MULTIPLIER_STEP = 0.05
GRID_MULTIPLIER_COUNT = 45
GRID_REVENUE_START = 10_000_000.0
GRID_REVENUE_STEP = 10_000_000.0
GRID_REVENUE_COUNT = 50

# FHIR resource types accepted from the change feed.
FHIR_RESOURCE_TYPES = (
    "Patient",
    "Encounter",
    "Condition",
    "Procedure",
    "MedicationRequest",
    "Observation",
    "DiagnosticReport",
    "Immunization",
)
