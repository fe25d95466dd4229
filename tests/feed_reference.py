"""A plain-Python reading of the FHIR feed rules, used to check the Spark version."""

from __future__ import annotations

import datetime as dt
import json
import re

TYPES = ("Patient", "Encounter", "Condition", "Procedure", "MedicationRequest", "Observation",
         "DiagnosticReport", "Immunization")


def classify(rec: dict):
    """(accepted, parsed object or None, url type, url id)."""
    m = re.match(r"^([A-Za-z]+)/([^/\s]+)$", rec["request_url"] or "")
    if not m or m.group(1) not in TYPES:
        return False, None, None, None
    utype, uid = m.group(1), m.group(2)
    if rec["method"] == "DELETE":
        return True, None, utype, uid
    if rec["method"] != "PUT" or rec["raw_json"] is None:
        return False, None, utype, uid
    try:
        obj = json.loads(rec["raw_json"].strip())
    except ValueError:
        return False, None, utype, uid
    if not isinstance(obj, dict):
        return False, None, utype, uid
    rt = obj.get("resourceType")
    if rt != utype or str(rt).lower() != rec["resource_type"].strip().lower() or obj.get("id") != uid:
        return False, None, utype, uid
    v = (obj.get("meta") or {}).get("versionId")
    whole = (isinstance(v, str) and re.fullmatch(r"[0-9]+", v)) or (
        isinstance(v, int) and not isinstance(v, bool) and v >= 0)
    return bool(whole), obj, utype, uid


def utc(text):
    if text is None:
        return None
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
