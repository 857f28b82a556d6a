"""Sources and sinks: stored tables, intake files, catalogue lines, recorded API responses, snapshots."""
