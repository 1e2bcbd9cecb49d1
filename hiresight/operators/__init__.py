"""The analyses. Each function takes a ``JobTables`` bundle and parameters and returns a
lazy DataFrame; none triggers an action or changes a session setting."""
