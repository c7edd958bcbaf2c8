"""Sources and sinks: register tables, the request log, snapshots and exports."""
