"""Named jobs: each takes a session and the folder holding the export tables and
returns the result DataFrame. Jobs that persist results write under the
session's output root (see :mod:`memberflow.session`)."""
