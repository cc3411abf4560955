"""Streaming jobs that incrementally update warehouse tables as files arrive.

They use no watermarks, because late data is always accepted. Results do not depend on duplicates,
arrival order or batch boundaries, and each stream resumes from its checkpoint in the warehouse.
"""
