"""Jobs that write to storage: publishing, loading and maintenance."""
