"""Output sinks: warehouse tables and scratch storage in the shared checkpoint folder."""
