"""Views that expose intermediate steps of the loads and reports, for debugging the generated documents."""
