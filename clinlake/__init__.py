"""clinlake: clinical analytics on Spark.

Turns flattened FHIR records into OMOP CDM tables, measures 30-day hospital
readmissions, prices readmission-program penalties over scenario grids, answers
population questions and fits risk, segmentation and forecasting models. Every
operator is a DataFrame -> DataFrame function so that Catalyst plans the work.
"""

__all__ = ["constants", "session"]
