"""Fixed vocabulary of the issue-tracker warehouse.

Column names, value sets and limits that the jobs share. Everything that a
measure or a cleaning rule compares against lives here, so a team can adjust a
value set in one place.
"""

from __future__ import annotations

# Text tokens that an export writes for a missing value. A field equal to one of
# them (exactly, case and blanks included) is read as null. These are the
# default missing-value markers of the pandas CSV reader; lower-case "none" is
# deliberately absent because it is a real priority.
NA_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Display name of the unknown member (key 0) and its match key.
UNKNOWN = "Unknown"
UNKNOWN_KEY = "unknown"

# The sixteen free-text columns of an export, in export order.
TEXT_COLUMNS = (
    "project",
    "reporter",
    "assignee",
    "priority",
    "severity",
    "reproducibility",
    "product_version",
    "fixed_version",
    "category",
    "os_platform",
    "os_name",
    "os_version",
    "view_status",
    "status",
    "resolution",
    "summary",
)

# Columns whose labels are lower-cased after the unknown fill.
LOWERCASE_COLUMNS = (
    "priority",
    "severity",
    "reproducibility",
    "category",
    "view_status",
    "status",
    "resolution",
)

DATE_COLUMNS = ("date_submitted", "date_updated")

# Column order of a cleaned snapshot row.
STAGED_COLUMNS = ("bug_id", "snapshot_date") + TEXT_COLUMNS + DATE_COLUMNS

# Longest text, in characters, that the warehouse stores per column.
MAX_LENGTHS = {
    "project": 255,
    "reporter": 100,
    "assignee": 100,
    "priority": 50,
    "severity": 50,
    "reproducibility": 100,
    "product_version": 100,
    "fixed_version": 100,
    "category": 100,
    "os_platform": 100,
    "os_name": 100,
    "os_version": 100,
    "view_status": 50,
    "status": 50,
    "resolution": 50,
    "summary": 500,
}

# CSV header of each export column. Files may order them differently.
CSV_HEADERS = {
    "Id": "bug_id",
    "Project": "project",
    "Reporter": "reporter",
    "Assigned To": "assignee",
    "Priority": "priority",
    "Severity": "severity",
    "Reproducibility": "reproducibility",
    "Product Version": "product_version",
    "Category": "category",
    "Date Submitted": "date_submitted",
    "OS": "os_name",
    "OS Version": "os_version",
    "Platform": "os_platform",
    "View Status": "view_status",
    "Updated": "date_updated",
    "Summary": "summary",
    "Status": "status",
    "Resolution": "resolution",
    "Fixed in Version": "fixed_version",
}

# Dimensions fed by one column each, and the column that feeds them.
SINGLE_SOURCE_DIMENSIONS = {
    "project": ("project",),
    "priority": ("priority",),
    "severity": ("severity",),
    "reproducibility": ("reproducibility",),
    "category": ("category",),
}

# Dimensions fed by several columns that share one key space.
SHARED_DIMENSIONS = {
    "user": ("reporter", "assignee"),
    "version": ("product_version", "fixed_version"),
    "status": ("view_status", "status", "resolution"),
}

# Every name-keyed dimension family and its source columns.
NAME_DIMENSIONS = {**SINGLE_SOURCE_DIMENSIONS, **SHARED_DIMENSIONS}

OS_PARTS = ("os_platform", "os_name", "os_version")

# Fact role -> (dimension family, source column of the staged row).
FACT_ROLES = {
    "project": ("project", "project"),
    "reporter": ("user", "reporter"),
    "assignee": ("user", "assignee"),
    "priority": ("priority", "priority"),
    "severity": ("severity", "severity"),
    "reproducibility": ("reproducibility", "reproducibility"),
    "product_version": ("version", "product_version"),
    "fixed_version": ("version", "fixed_version"),
    "category": ("category", "category"),
    "view_status": ("status", "view_status"),
    "status": ("status", "status"),
    "resolution": ("status", "resolution"),
}

# Column order of the history fact.
FACT_COLUMNS = (
    "bug_fact_key",
    "bug_id",
    "valid_from_id",
    "valid_to_id",
    "is_current",
    "summary",
    "date_submitted_id",
    "date_updated_id",
    "project_id",
    "reporter_id",
    "assignee_id",
    "priority_id",
    "severity_id",
    "reproducibility_id",
    "product_version_id",
    "fixed_version_id",
    "category_id",
    "os_id",
    "view_status_id",
    "status_id",
    "resolution_id",
)

# Resolution sets of the live measures: a bug is resolved when its resolution
# is one of RESOLVED, fixed when it is one of FIXED. CLOSED is the closed set of
# the older model. Values are match keys.
RESOLVED = ("fixed", "resolved", "won't fix", "unable to reproduce", "no change required")
FIXED = ("fixed", "resolved")
CLOSED = ("fixed", "closed", "resolved", "verified")

# Workflow states that the modelling flags count as open.
OPEN_STATUSES = ("new", "open")

# Summary line of the top-developer measure when nobody qualifies.
NO_DATA_TEXT = "Aucune donnée"

# Operating-system families: first matching rule wins; names are match keys.
OS_FAMILY_RULES = (
    ("windows", ("windows",)),
    ("macos", ("mac", "os x")),
    (
        "linux",
        ("linux", "ubuntu", "debian", "fedora", "opensuse", "centos", "mint", "arch", "suse", "red hat"),
    ),
)
OS_FAMILY_OTHER = "other"
