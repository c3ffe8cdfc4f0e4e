"""Jobs that maintain persisted tables: the quality gate, publishing, audit and incremental ingest.

Each job resumes from the state in its output folder, so it can be scheduled, stopped and rerun.
If no output folder is given, it uses a new one in the session's scratch space.
"""
