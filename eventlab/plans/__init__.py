"""Jobs: functions of (spark, folder) that read the input tables and compose operators.

``folder`` holds one Parquet table per name (``event_log.parquet`` ...).
Every job sets the session to UTC first, since calendar columns, dates and
text times are defined in UTC.
"""
