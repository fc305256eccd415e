"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive days late and must still be counted, so no job sets a watermark. State is
therefore kept on disk, in RocksDB or warehouse tables, never on the executor heap.
"""
