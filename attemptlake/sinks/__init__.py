"""Output sinks for the jobs: attempts, reports, quarantine, gradebook and database."""
