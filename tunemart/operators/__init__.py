"""General-purpose DataFrame operators that prevent a hot key from overloading a single task."""
