"""Jobs: each takes a session and the folder holding the tables, runs a whole analysis and returns a
DataFrame (gap and burst reports, machine and region profiles, raw-line audits, bundle imports, models)."""
