"""Named jobs. Each function takes a session and the folder holding the
landed tables and returns the job's result as a lazy DataFrame; the
operators it composes live in ``alertlens.operators``."""
