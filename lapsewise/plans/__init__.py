"""Jobs: functions of (spark, data_dir) that read the marketplace tables and return a result.

Each job is a complete, runnable unit a data team schedules: it reads the tables
it needs from ``data_dir``, runs the operators and, where the job's purpose is to
keep a result, writes it under the session's shared storage folder.
"""
