"""Output sinks: the target's REST API, CSV reports and JSON logs."""
