"""Reference SQL (DuckDB dialect) stating what some operators return.

Each file is named for the result it computes and reads the flat tables as
views under their own names. Tests run it in DuckDB and compare with Spark.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


# Queries whose result is the one stated by another query's SQL (jobs and streams
# that write, or keep up to date, what the named query returns).
SAME_RESULT = {
    "fhir_stream_ingest": "fhir_feed_ingest",
    "fhir_feed_ingest_job": "fhir_feed_ingest",
    "allcause_readmissions_stream": "allcause_readmission_flags",
    "lab_forecast_job": "lab_trend_forecast",
    "clinical_data_quality_job": "clinical_data_quality",
    "encounter_upsert_job": "encounter_upsert_merge",
}


def statements() -> dict[str, str]:
    """Query name -> name of the SQL file that states its result."""
    return {**{n: n for n in available()}, **SAME_RESULT}


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
