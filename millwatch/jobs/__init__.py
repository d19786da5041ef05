"""Jobs that run on a schedule or on demand."""
