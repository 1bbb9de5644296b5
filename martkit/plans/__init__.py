"""Multi-step plans: one full run, the daily load, silver/gold builds, incremental upserts."""
