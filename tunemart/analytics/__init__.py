"""Reports on plays, listeners and catalogue match quality."""
