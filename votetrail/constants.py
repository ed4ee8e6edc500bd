"""Fixed values of the log format, the region codes and the burst defaults."""

from __future__ import annotations

# The 28 region codes in their fixed order; ZZ stands for votes cast abroad.
REGION_CODES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO", "ZZ",
)

# A record is a completed vote exactly when event and message equal these texts.
VOTE_EVENT = "VOTA"
VOTE_MESSAGE = "O voto do eleitor foi computado"

# Companion files inside bundles and archives that are skipped without reading.
SKIP_SUFFIXES = (".pdf", ".bu", ".busa", ".imgbu", ".imgbusa", ".rdv", ".vscmr", ".vscsa")

# Entries with this suffix inside an archive are logs; anything else is tried as an archive.
LOG_SUFFIX = ".dat"

# Maximum widths of the text fields of a log record, in characters.
FIELD_WIDTHS = {"level": 10, "contest": 8, "event": 15, "message": 255, "hash": 16}

# Reject reasons.
REASON_ARCHIVE = "archive"
REASON_ARITY = "arity"
REASON_TIMESTAMP = "timestamp"
REASON_WIDTH = "width"

# Numbers of an election's rounds.
ROUNDS = (1, 2)

# Burst defaults: gap bound S in seconds and run threshold Q.
DEFAULT_BURST_SECONDS = 10
DEFAULT_BURST_MIN_RUN = 5


def validate_region(region: str) -> str:
    """Return ``region`` if it is one of the 28 codes, else raise ``ValueError``."""
    if region not in REGION_CODES:
        raise ValueError(f"unknown region code {region!r}; expected one of {', '.join(REGION_CODES)}")
    return region


def validate_round(round_no) -> int:
    """Return ``round_no`` as an int if it is 1 or 2, else raise ``ValueError``."""
    if isinstance(round_no, bool) or not isinstance(round_no, int) or round_no not in ROUNDS:
        raise ValueError(f"round must be 1 or 2, got {round_no!r}")
    return round_no


def validate_positive_int(name: str, value) -> int:
    """Return ``value`` if it is a whole number of at least 1, else raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive whole number, got {value!r}")
    return value
