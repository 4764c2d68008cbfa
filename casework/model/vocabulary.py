"""String constants for the case records: allowed values, statuses and rejection messages."""

# Allowed values for each enum column. Comparisons are case-insensitive.
WARRANT_TYPES = (
    "Search",
    "Arrest",
    "Seizure",
    "Detention",
    "Surveillance",
    "Tracking",
    "Wiretap",
    "Subpoena",
    "Device Search",
    "Data Access",
)
EVENT_TYPES = (
    "interrogation",
    "search",
    "court filing",
    "Suspect handling",
    "Witness interview",
    "Scene search",
    "Evidence collection",
    "Surveillance operation",
    "Area canvass",
    "Stakeout operation",
    "Lead update",
    "Tip received",
)
EVIDENCE_TYPES = ("weapon", "digital file", "biological sample", "physical", "chemical")
TRANSFER_REASONS = (
    "sent to lab",
    "stored",
    "retrieved for court",
    "archived",
    "destroyed",
    "transferred to another department",
)
TECHNIQUES = (
    "DNA profiling",
    "Blood typing",
    "Fingerprint comparison",
    "Footprint analysis",
    "Drug testing",
    "Bullet comparison",
    "Firearm examination",
    "Toxicology test",
    "Explosive residue",
    "Gunshot residue",
    "Computer forensics",
    "Network analysis",
    "Trace detection",
    "Evidence preservation",
    "Scene reconstruction",
)
JUDGE_ROLES = (
    "Chief Judge",
    "Trial Judge",
    "Magistrate",
    "Justice",
    "Appellate",
    "Senior Judge",
)

# Case statuses.
PENDING = "Pending"
OPEN = "Open"
CLOSED = "Closed"

# Error messages returned when a pre-insert check rejects a row.
CASE_NOT_OPEN = "Cannot issue warrant for non-Open case."
OTHER_ROLE_HELD = "Personnel already has another specialized role"
SAME_ROLE_HELD = "Duplicate role"
UNKNOWN_PERSON = "Unknown personnel"

# Pre-insert errors that reject the entire insert and take precedence over constraint violations.
SIGNALS = (CASE_NOT_OPEN, OTHER_ROLE_HELD)

# Standard SQLSTATE codes for a constraint violation and an application-defined error.
CONSTRAINT_STATE, SIGNAL_STATE = "23000", "45000"
