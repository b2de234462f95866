"""Named queries and jobs: functions of (spark, base_dir) that read the
service's tables below ``base_dir`` and return a DataFrame."""
