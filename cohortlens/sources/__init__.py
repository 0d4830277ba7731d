"""Sources and sinks: stored tables, SOFT family files, workbooks and report files."""
