"""Writers: appends, idempotent merges, grouped atomic publication and CSV exports."""
