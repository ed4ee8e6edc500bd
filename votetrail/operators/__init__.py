"""Reusable DataFrame operators: skew-safe ordered scans, vote gaps and histograms, burst runs, the
raw-record rules and record numbering, and distribution summaries from value counts."""
